"""Price models per brand and model, fitted from sufficient statistics.

Least squares needs only sums of products, so each group's fit is one
aggregation with map-side combining: a model holding a large part of the
listings costs a few partial moments, never a task full of its rows.  Moments
are taken about the mean and merge without large sums, so groups of any size
keep their precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import fold
from pricelens.operators.ranks import exact_quantiles, group_key, group_price_stats
from pricelens.session import materialize, stored

REFERENCE_YEAR = 2024


def ols_fits(
    df: DataFrame,
    keys: Sequence[str],
    y: Column,
    x1: Column,
    x2: Column,
    min_rows: int = 3,
) -> DataFrame:
    """Per group, least squares ``y ~ intercept + b1 * x1 + b2 * x2``.

    Rows with a NULL in ``y``, ``x1`` or ``x2`` do not count.  Groups with fewer than ``min_rows`` rows, or whose regressors with a
    constant are linearly dependent, give no row.  Returns keys, ``n``,
    ``intercept``, ``b1``, ``b2`` and ``r2`` (NULL when y is constant).
    """
    keys = list(keys)
    values = {"a": x1, "m": x2, "y": y}
    rows = df.select(group_key(keys).alias("_g"), *(c.cast("double").alias(name) for name, c in values.items())).dropna(subset=[*values])
    s = rows.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.avg(c).alias(f"m{c}") for c in values),
        *((F.covar_pop(p, q) * F.count(F.lit(1))).alias(f"c{p}{q}") for p, q in ("aa", "mm", "am", "ay", "my", "yy")),
    )
    det = F.col("caa") * F.col("cmm") - F.col("cam") * F.col("cam")
    independent = (F.col("caa") > 0) & (F.col("cmm") > 0) & (det > F.lit(1e-9) * F.col("caa") * F.col("cmm"))
    s = s.where((F.col("n") >= min_rows) & independent).withColumn("_det", det)
    b1 = (F.col("cay") * F.col("cmm") - F.col("cmy") * F.col("cam")) / F.col("_det")
    b2 = (F.col("cmy") * F.col("caa") - F.col("cay") * F.col("cam")) / F.col("_det")
    s = s.withColumn("b1", b1).withColumn("b2", b2)
    explained = F.col("b1") * F.col("cay") + F.col("b2") * F.col("cmy")
    r2 = F.when(F.col("cyy") > 0, F.lit(1.0) - (F.col("cyy") - explained) / F.col("cyy"))
    return s.select(
        *[F.col(f"_g.{k}").alias(k) for k in keys],
        "n",
        (F.col("my") - F.col("b1") * F.col("ma") - F.col("b2") * F.col("mm")).alias("intercept"),
        "b1",
        "b2",
        r2.alias("r2"),
    )


def price_regression_by_model(cleaned: DataFrame, keys: Sequence[str] = ("brand", "model")) -> DataFrame:
    """Per model: price ~ intercept + age_coef * (2024 - year) + mileage_coef * mileage."""
    age = F.lit(REFERENCE_YEAR) - F.col("year")
    fits = ols_fits(cleaned, keys, F.col("price_rub"), age, F.col("mileage_km"))
    return fits.select(*keys, "n", "intercept", F.col("b1").alias("age_coef"), F.col("b2").alias("mileage_coef"), "r2")


def bargain_listings(cleaned: DataFrame, fits: DataFrame, discount: float = 0.25, keys: Sequence[str] = ("brand", "model")) -> DataFrame:
    """Listings priced at least ``discount`` below their model's fitted price."""
    keys = list(keys)
    f = fits.select(group_key(keys).alias("_g"), "intercept", "age_coef", "mileage_coef")
    rows = cleaned.withColumn("_g", group_key(keys)).join(f, "_g")
    fitted = F.col("intercept") + F.col("age_coef") * (F.lit(REFERENCE_YEAR) - F.col("year")) + F.col("mileage_coef") * F.col("mileage_km")
    rows = rows.withColumn("fitted_price", fitted)
    price = F.col("price_rub").cast("double")
    hit = (F.col("fitted_price") > 0) & (price <= F.lit(1.0 - discount) * F.col("fitted_price"))
    return rows.where(hit).select(
        "url",
        "parsing_date",
        "brand",
        "model",
        "price_rub",
        "fitted_price",
        (F.lit(100.0) * (F.lit(1.0) - price / F.col("fitted_price"))).alias("discount_pct"),
    )


def group_medians(cleaned: DataFrame, keys: Sequence[str]) -> DataFrame:
    stats = group_price_stats(cleaned, list(keys), extremes=False, mileage=False)
    return stats.select(*keys, "median_price")


class FairPriceModel:
    """Asking-price model: per (brand, model) a log-linear fit on age and mileage.

    ``log(price) ~ intercept + b1 * age + b2 * mileage`` is fitted per model
    from sufficient statistics.  Models without a fit fall back to their
    training median, unseen models to the overall training median.  What a
    fit leaves over is then explained by the city and the seller type: each
    value's mean remainder, drawn towards 0 where few rows have it.  The
    fitted parameters are small tables, saved and loaded as Parquet.
    """

    def __init__(self, params: DataFrame, overall_median, effects: DataFrame):
        self.params = params
        self.overall_median = overall_median
        self.effects = effects  # (feature, value, effect)

    @classmethod
    def fit(cls, train: DataFrame, min_rows: int = 5) -> FairPriceModel:
        log_price = F.ln(F.col("price_rub").cast("double"))
        age = F.lit(REFERENCE_YEAR) - F.col("year")
        positive = train.where(F.col("price_rub") > 0)
        fits = ols_fits(positive, _MODEL_KEYS, log_price, age, F.col("mileage_km"), min_rows=min_rows)
        medians = group_medians(train, _MODEL_KEYS)
        params = stored(group_medians_join(medians, fits))  # every prediction reads them
        overall = group_price_stats(train, [], extremes=False, mileage=False).first()
        none = train.sparkSession.createDataFrame([], "feature string, value string, effect double")
        model = cls(params, overall["median_price"] if overall else None, none)
        for feature in ("city", "seller_type"):
            left = log_price - F.ln("prediction")
            by_value = model.predict(positive).where("prediction > 0").groupBy(fold(feature).alias("value"))
            effects = by_value.agg((F.sum(left) / (F.count(left) + FEW_ROWS)).alias("effect")).where("effect is not null")
            model.effects = materialize(model.effects.unionByName(effects.select(F.lit(feature).alias("feature"), "value", "effect")))
        return model

    def predict(self, rows: DataFrame, use_fit: bool = True) -> DataFrame:
        """Add ``prediction``; ``use_fit=False`` predicts the medians alone."""
        p = self.params.select(group_key(_MODEL_KEYS).alias("_g"), "intercept", "b1", "b2", "median_price")
        joined = rows.withColumn("_g", group_key(_MODEL_KEYS)).join(p, "_g", "left").drop("_g")
        age = F.lit(REFERENCE_YEAR) - F.col("year")
        fitted = F.exp(F.col("intercept") + F.col("b1") * age + F.col("b2") * F.col("mileage_km"))
        fallback = F.coalesce(F.col("median_price").cast("double"), F.lit(self.overall_median).cast("double"))
        out = joined.withColumn("prediction", F.coalesce(fitted, fallback) if use_fit else fallback)
        for feature in ("city", "seller_type") if use_fit else ():
            effects = self.effects.where(F.col("feature") == feature).select(F.col("value").alias("_value"), "effect")
            out = out.join(effects, fold(feature) == F.col("_value"), "left").drop("_value")
            out = out.withColumn("prediction", F.col("prediction") * F.exp(F.coalesce("effect", F.lit(0.0)))).drop("effect")
        return out.drop("intercept", "b1", "b2", "median_price")

    def save(self, path: str) -> None:
        params = self.params.withColumn("_overall_median", F.lit(self.overall_median).cast("decimal(12,2)"))
        params.write.mode("overwrite").parquet(f"{path}/models")
        self.effects.write.mode("overwrite").parquet(f"{path}/effects")

    @classmethod
    def load(cls, spark, path: str) -> FairPriceModel:
        df = spark.read.parquet(f"{path}/models")
        row = df.select("_overall_median").first()
        return cls(df.drop("_overall_median"), row[0] if row else None, spark.read.parquet(f"{path}/effects"))


_MODEL_KEYS = ["brand", "model"]
FEW_ROWS = 20  # so many rows of a city or seller type halve its effect


def group_medians_join(medians: DataFrame, fits: DataFrame) -> DataFrame:
    m = medians.withColumn("_g", group_key(_MODEL_KEYS))
    f = fits.select(group_key(_MODEL_KEYS).alias("_g"), "intercept", "b1", "b2")
    return m.join(f, "_g", "left").drop("_g")


def fair_price_evaluation(cleaned: DataFrame, split_date: str = "2024-06-01") -> tuple[DataFrame, FairPriceModel]:
    """Train before ``split_date``, test on later rows of urls unseen in training.

    Returns one row (train_rows, test_rows, median_ape, baseline_ape) and the
    fitted model.  The baseline predicts each test row's training median for
    its model, or the overall training median.
    """
    split = F.lit(split_date).cast("date")
    train = cleaned.where(F.col("parsing_date") < split)
    later = cleaned.where(F.col("parsing_date") >= split)
    seen = train.where(F.col("url").isNotNull()).select("url").distinct()
    test = stored(later.join(seen, "url", "left_anti"))
    model = FairPriceModel.fit(train)
    scored = model.predict(test)
    base = model.predict(test, use_fit=False).withColumnRenamed("prediction", "baseline")
    price = F.col("price_rub").cast("double")

    def ape(col: str) -> F.Column:
        # fraction scaled to an integer of 1e-9 steps, so the exact median works on longs; a price of a kopeck fits too
        return F.round(F.least(F.abs(F.col(col) - price) / price, F.lit(9e9)) * F.lit(1e9)).cast("long")

    med_model = exact_quantiles(scored.where(F.col("price_rub") > 0), [], ape("prediction"), {"m": 0.5})
    med_base = exact_quantiles(base.where(F.col("price_rub") > 0), [], ape("baseline"), {"m": 0.5})
    out = cleaned.sparkSession.range(1).select(
        train.agg(F.count(F.lit(1))).scalar().alias("train_rows"),
        test.agg(F.count(F.lit(1))).scalar().alias("test_rows"),
        med_model.select(F.col("m").cast("double") / 1e9).scalar().alias("median_ape"),
        med_base.select(F.col("m").cast("double") / 1e9).scalar().alias("baseline_ape"),
    )
    return out, model
