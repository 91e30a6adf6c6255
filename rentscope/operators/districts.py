"""One spelling for every district."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.storage import shared_dir


def plain_name(text: str) -> str:
    """Letters and digits only, without accents, in lower case; a text without any stays as it is."""
    letters = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] == "L" or c.isdecimal())
    # No text of letters and digits starts with a blank, so texts without any meet no others.
    return letters.lower() if letters else f" {text}"


@F.pandas_udf(T.StringType())
def _plain_names(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(plain_name)


def district_names(listings: DataFrame) -> DataFrame:
    """district, name, listings and district_listings for every spelling.

    ``name`` is the spelling that most listings of the district use (ties: the first in byte
    order). Spellings are counted first, so Python sees each one once.
    """
    shared_dir(listings.sparkSession)
    counted = listings.where("district is not null").groupBy("district").agg(F.count(F.lit(1)).alias("listings"))
    same = Window.partitionBy("plain")
    return (counted.withColumn("plain", _plain_names("district"))
            .select("district", F.min(F.struct(-F.col("listings"), "district")).over(same)["district"].alias("name"),
                    "listings", F.sum("listings").over(same).alias("district_listings")).checkpoint())


def with_district_names(listings: DataFrame, names: DataFrame) -> DataFrame:
    """``listings`` with each district replaced by its name; null stays null."""
    joined = listings.join(names.select("district", "name"), "district", "left")
    return joined.select(*(F.col("name").alias(c) if c == "district" else F.col(c) for c in listings.columns))
