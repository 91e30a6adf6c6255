"""Fair prices for listings, estimated from listings that had no part in their own estimate.

Listings are dealt into folds by a hash of their id. For each currency and price period, the
listings of all other folds give a linear model of the price and a median price. Where the
model is not clearly better than the median on those same listings, the median is the estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import fold_ascii
from rentscope.schema import FLAG_COLUMNS
from rentscope.storage import shared_dir

FOLDS = 5
NUMBERS = ["rooms", "floor_area", "bathrooms", "floor", "total_floors", "ceiling_height"]
#: Text columns and into how many groups their values are hashed.
KINDS = {"district": 12, "renovation": 4, "construction_type": 4}
SIZE = 2 * len(NUMBERS) + sum(KINDS.values()) + 3
MARKET = ["currency", "price_period"]


def details(listings: DataFrame) -> Column:
    """What the model knows of a listing, as SIZE numbers; missing values have marks of their own."""
    values = [F.lit(1.0), F.coalesce("is_dealer", F.lit(False)).cast("double"),
              sum(F.coalesce(F.col(c), F.lit(False)).cast("double") for c in FLAG_COLUMNS if c in listings.columns)]
    for name in NUMBERS:
        values += [F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.col(name).isNull().cast("double")]
    for name, groups in KINDS.items():
        group = F.pmod(F.xxhash64(fold_ascii(F.trim(F.col(name)))), F.lit(groups))
        values += [(group == i).cast("double") for i in range(groups)]
    return F.array(*values)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each market and fold, the sums that least squares needs: details times details and price."""
    for batch in batches:
        x = batch.column("details").flatten().to_numpy().reshape(-1, SIZE)
        both = np.column_stack((x, batch.column("price").to_numpy()))
        keys = batch.select([*MARKET, "fold"]).to_pandas()
        for key, rows in keys.groupby([*MARKET, "fold"]).indices.items():
            yield pa.RecordBatch.from_pydict(dict(zip([*MARKET, "fold"], ([k] for k in key), strict=True)) | {"sums": [(both[rows].T @ both[rows]).ravel()]},
                                             pa.schema([("currency", pa.string()), ("price_period", pa.string()), ("fold", pa.int32()), ("sums", pa.list_(pa.float64()))]))


def _solve(folds: pd.DataFrame) -> pd.DataFrame:
    """One market's model for each fold, from the sums of the other folds."""
    sums = {fold: np.array(values).reshape(SIZE + 1, SIZE + 1) for fold, values in zip(folds["fold"], folds["sums"], strict=True)}
    out = []
    for fold in range(FOLDS):
        others = [matrix for other, matrix in sorted(sums.items()) if other != fold]
        if others:
            total = sum(others)
            scale = np.sqrt(np.maximum(np.diag(total)[:SIZE], 1e-12))
            model = np.linalg.solve(total[:SIZE, :SIZE] / np.outer(scale, scale) + 1e-7 * np.eye(SIZE), total[:SIZE, SIZE] / scale) / scale
            out.append((*folds[MARKET].iloc[0], fold, model.tolist()))
    return pd.DataFrame(out, columns=[*MARKET, "fold", "model"])


def price_estimates(listings: DataFrame) -> DataFrame:
    """id, price, currency, price_period and estimate of listings with a price above 0 in a known currency and period.

    A listing's own price never influences its estimate. It is null if no other listing has
    the same currency and period.
    """
    shared_dir(listings.sparkSession)
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int")
    priced = (listings.where("price > 0 and currency is not null and price_period is not null")
              .select("id", F.col("price").cast("bigint").alias("price"), *MARKET, fold.alias("fold"), details(listings).alias("details")).checkpoint())
    sums = priced.select("price", "details", *MARKET, "fold").mapInArrow(_products, "currency string, price_period string, fold int, sums array<double>")
    # Sums are added place by place, so no task holds more than one matrix for each fold.
    added = (sums.select(*MARKET, "fold", F.posexplode("sums")).groupBy(*MARKET, "fold", "pos").agg(F.sum("col").alias("sum"))
             .groupBy(*MARKET, "fold").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "sum"))), lambda s: s["sum"]).alias("sums")))
    models = added.groupBy(*MARKET).applyInPandas(_solve, "currency string, price_period string, fold int, model array<double>")

    # Every fold's view of the market: listings of all other folds.
    left_out = F.explode(F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda n: n != F.col("own")))
    medians = (priced.groupBy(*MARKET, F.col("fold").alias("own"), "price").agg(F.count(F.lit(1)).alias("n"))
               .select(*MARKET, "price", "n", left_out.alias("fold")).groupBy(*MARKET, "fold")
               .agg(F.percentile("price", F.lit(0.5), F.col("n")).alias("median")))
    views = models.join(medians, [*MARKET, "fold"]).checkpoint()
    guess = F.aggregate(F.zip_with("details", "model", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    seen = priced.withColumnRenamed("fold", "own").withColumn("fold", left_out).join(views, [*MARKET, "fold"])
    errors = seen.groupBy(*MARKET, "fold").agg(
        (F.sum(F.abs(guess - F.col("price"))) * (1 + 2 * SIZE / F.count(F.lit(1))) < F.sum(F.abs(F.col("median") - F.col("price")))).alias("better"))
    market = priced.groupBy(*MARKET).agg(F.sum("price").alias("all_prices"), F.count(F.lit(1)).alias("n"))
    known = priced.join(views.join(errors, [*MARKET, "fold"]), [*MARKET, "fold"], "left").join(market, MARKET)
    # Few listings may all be in one fold; then the mean of the others has to do.
    others = F.when(F.col("n") > 1, (F.col("all_prices") - F.col("price")) / (F.col("n") - 1))
    estimate = F.when(F.col("better") & (guess > 0), guess).otherwise(F.coalesce("median", others))
    return known.select("id", "price", *MARKET, estimate.alias("estimate"))
