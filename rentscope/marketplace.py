"""Site profile: where pages live and how the site labels listing attributes.

Everything site-specific that extraction needs is here, so another marketplace with
the same page layout only needs another profile.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Attribute labels that name a yes/no feature; the item's text equals the label exactly.
FLAG_LABELS = {
    "Intercom entry": "intercom",
    "Concierge": "concierge",
    "Playground": "playground",
    "Outdoor": "parking_outdoor",
    "Covered": "parking_covered",
    "Garage": "parking_garage",
    "Television": "has_tv",
    "Air conditioner": "has_ac",
    "Internet": "has_internet",
    "Fridge": "has_fridge",
    "Stove": "has_stove",
    "Microwave": "has_microwave",
    "Coffee maker": "has_coffee_maker",
    "Dishwasher": "has_dishwasher",
    "Washing machine": "has_washer",
    "Drying machine": "has_dryer",
    "Water Heater": "has_water_heater",
    "Iron": "has_iron",
    "Hair dryer": "has_hair_dryer",
    "Yard view": "view_yard",
    "Street view": "view_street",
    "City view": "view_city",
    "Park view": "view_park",
    "View of Ararat": "view_ararat",
    "Towels": "has_towels",
    "Bed sheets": "has_bed_sheets",
    "Hygiene products": "has_hygiene_products",
}

# Attribute labels of numeric measures, tried in this order against the item's text
# (label, field, integer?). "Floor" must come after the other labels containing it.
MEASURE_LABELS = [
    ("Floors in the Building", "total_floors", True),
    ("Floor Area", "floor_area", False),
    ("Ceiling Height", "ceiling_height", False),
    ("Number of Rooms", "rooms", True),
    ("Number of Bathrooms", "bathrooms", True),
    ("Floor", "floor", True),
]

# Attribute labels followed by a value, tried in this order (label, field, integer?).
KEY_VALUE_LABELS = [
    ("Construction Type", "construction_type", False),
    ("Balcony", "balcony", False),
    ("Renovation", "renovation", False),
    ("Number of Guests", "max_guests", True),
    ("Children Are Welcome", "children_welcome", False),
    ("Pets Allowed", "pets_allowed", False),
]

# Attribute labels followed by a yes/no style value.
YES_NO_LABELS = [
    ("New Construction", "new_construction"),
    ("Elevator", "elevator"),
]

# The 41 fields an attribute item can set, in listing column order, with their types.
ATTRIBUTE_FIELDS = [
    ("new_construction", "boolean"), ("elevator", "boolean"), ("intercom", "boolean"),
    ("concierge", "boolean"), ("playground", "boolean"), ("parking_outdoor", "boolean"),
    ("parking_covered", "boolean"), ("parking_garage", "boolean"), ("has_tv", "boolean"),
    ("has_ac", "boolean"), ("has_internet", "boolean"), ("has_fridge", "boolean"),
    ("has_stove", "boolean"), ("has_microwave", "boolean"), ("has_coffee_maker", "boolean"),
    ("has_dishwasher", "boolean"), ("has_washer", "boolean"), ("has_dryer", "boolean"),
    ("has_water_heater", "boolean"), ("has_iron", "boolean"), ("has_hair_dryer", "boolean"),
    ("view_yard", "boolean"), ("view_street", "boolean"), ("view_city", "boolean"),
    ("view_park", "boolean"), ("view_ararat", "boolean"), ("has_towels", "boolean"),
    ("has_bed_sheets", "boolean"), ("has_hygiene_products", "boolean"),
    ("rooms", "int"), ("bathrooms", "int"), ("floor", "int"), ("total_floors", "int"),
    ("floor_area", "double"), ("ceiling_height", "double"),
    ("construction_type", "string"), ("balcony", "string"), ("renovation", "string"),
    ("max_guests", "int"), ("children_welcome", "string"), ("pets_allowed", "string"),
]


@dataclass(frozen=True)
class SiteProfile:
    """Addresses and markup names of one marketplace."""

    base_url: str = "https://rentals.example"
    image_host: str = "rentals.example"
    photo_host: str = "s.rentals.example"
    category_marker: str = "/en/category/"
    item_marker: str = "/en/item/"
    card_link_marker: str = "/item/"
    # The site marks "Elevator: Not available" and "New Construction: No" items as
    # present; with read_negation such values read as false instead.
    read_negation: bool = False
    flag_labels: dict = field(default_factory=lambda: dict(FLAG_LABELS))
    measure_labels: tuple = tuple(MEASURE_LABELS)
    key_value_labels: tuple = tuple(KEY_VALUE_LABELS)
    yes_no_labels: tuple = tuple(YES_NO_LABELS)


DEFAULT_PROFILE = SiteProfile()
