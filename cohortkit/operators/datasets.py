"""Training-set preparation: target selection, splitting, oversampling, pooling, de-duplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import FeatureSpec

TARGETS = {"sex": "sex_Y", "age": "age_Y"}


def feature_array(names: list[str]) -> Column:
    """The named features, in order, as array<double> with null as 0.0."""
    # nulls are replaced by one function, as code that does so for each feature is too long to be compiled well
    return F.transform(F.array(*[F.col(n).cast("double") for n in names]), lambda value: F.coalesce(value, F.lit(0.0)))


def select_target(parsed: DataFrame, spec: FeatureSpec, target: str = "age") -> DataFrame:
    """Rows whose chosen label is known, with the label as ``y`` and the features as ``x``."""
    ycol = TARGETS[target]
    return parsed.where(F.col(ycol).isNotNull() & (F.col(ycol) != -1)).select(
        "ouid",
        F.col("sex").cast("double").alias("sex"),
        F.col("age").cast("double").alias("age"),
        F.col("age_Y").cast("int").alias("label_age"),
        F.col(ycol).cast("double").alias("y"),
        feature_array(spec.names).alias("x"),
    )


def split_column(key: Column, seed: int, train_share: float = 0.8) -> Column:
    """'train' or 'valid' as a pure function of (seed, key).

    A seeded 64-bit hash of the key decides, so every row of one key lands
    on the same side and the split does not depend on partitioning.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(10000))
    return F.when(bucket < int(train_share * 10000), F.lit("train")).otherwise(F.lit("valid"))


def fold_column(key: Column, seed: int, folds: int) -> Column:
    """Fold number 0..folds-1 as a pure function of (seed, key)."""
    return F.pmod(F.xxhash64(F.lit(seed + 7919), key), F.lit(folds)).cast("int")


def split_train_validation(df: DataFrame, seed: int = 42, key: str = "ouid", train_share: float = 0.8) -> DataFrame:
    """Add ``split`` ('train' or 'valid') as a pure function of (seed, key)."""
    return df.withColumn("split", split_column(F.col(key), seed, train_share))


def pool_tenants(frames: dict[str, DataFrame]) -> DataFrame:
    """Append several tenants' training sets by column name, tagging each row with its tenant."""
    tagged = [df.withColumn("tenant", F.lit(t)) for t, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def factor_column(label: Column, factors: dict, tenant: Column | None = None, per_tenant: dict | None = None) -> Column:
    """Copies per row: from ``per_tenant[tenant][class]`` when given, else ``factors[class]``; null drops."""
    def chain(fs: dict) -> Column:
        c = None
        for cls, k in fs.items():
            c = F.when(label == cls, F.lit(k)) if c is None else c.when(label == cls, F.lit(k))
        return c if c is not None else F.lit(None).cast("int")

    if per_tenant and tenant is not None:
        out = None
        for t, fs in per_tenant.items():
            out = F.when(tenant == t, chain(fs)) if out is None else out.when(tenant == t, chain(fs))
        return out.otherwise(chain(factors))
    return chain(factors)


def oversample(
    df: DataFrame,
    label: str,
    factors: dict,
    *,
    tenant_col: str | None = None,
    per_tenant: dict | None = None,
) -> DataFrame:
    """Repeat each row a whole number of times per class (optionally per tenant).

    Classes without a factor are dropped. The repetition is a narrow
    ``explode`` in the same scan: no union of copies and no shuffle.
    """
    f = factor_column(F.col(label), factors, F.col(tenant_col) if tenant_col else None, per_tenant)
    return (
        df.withColumn("_copies", f)
        .where(F.col("_copies").isNotNull() & (F.col("_copies") > 0))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .drop("_copies", "_copy")
    )


def class_distribution(df: DataFrame, split: str = "split", label: str = "label") -> DataFrame:
    """Rows per (split, class) in one aggregation; null labels form their own class."""
    return df.groupBy(F.col(split).alias("split"), F.col(label).alias("class")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def keep_unique_features(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Keep a row only when no other row has the same feature values (null and 0 differ).

    Every copy of a repeated feature vector goes, even when labels agree,
    so this is not ``dropDuplicates``. A group-by on the features (as one
    struct key, which keeps the generated code small for wide feature
    sets) with a map-side partial count collapses a hot group of copies
    before the shuffle, so one huge group never lands whole on one task.
    """
    others = [c for c in df.columns if c not in feature_cols]
    g = df.groupBy(F.struct(*feature_cols).alias("_f")).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*others)).alias("_r")
    )
    out = {c: F.col(f"_r.{c}") for c in others}
    out.update({c: F.col(f"_f.{c}") for c in feature_cols})
    return g.where(F.col("_n") == 1).select(*[out[c].alias(c) for c in df.columns])


def constant_tag(df: DataFrame, tag: tuple[str, ...] | None, column: str = "game_label") -> DataFrame:
    """Set ``column`` to the tenant's constant tag array, or to a typed null array."""
    value = F.array(*[F.lit(t) for t in tag]) if tag is not None else F.lit(None).cast("array<string>")
    return df.withColumn(column, value)


INTEGERS = ("tinyint", "smallint", "int", "bigint")


def conform_schema(df: DataFrame, target: list[tuple[str, str]], renames: dict[str, str] | None = None) -> DataFrame:
    """Rename, order and cast columns by name to a target schema.

    Fractions cast to integer columns truncate toward zero; null stays
    null; source columns absent from the target are dropped. Whole numbers
    keep every digit, and one too large for its target fails the job.
    """
    renamed = df
    for src, dst in (renames or {}).items():
        renamed = renamed.withColumnRenamed(src, dst)
    cols = []
    for name, t in target:
        c, source = F.col(name), renamed.schema[name].dataType
        if t in INTEGERS and source.simpleString() in INTEGERS:
            c = c.cast(t)
        elif t in INTEGERS and source.simpleString().startswith("decimal"):
            # truncated before the cast, which then keeps every digit
            c = F.when(c < 0, F.ceil(c)).otherwise(F.floor(c)).cast(t)
        elif t in INTEGERS:
            whole = c.try_cast(t) if source.simpleString() == "string" else F.lit(None).cast(t)
            c = F.coalesce(whole, c.try_cast("double").try_cast(t))
        else:
            c = c.try_cast(t)
        cols.append(c.alias(name))
    return renamed.select(*cols)
