"""Feature preprocessing that is fitted on training data and applied without a shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    concat_ws,
    lit,
    sort_array,
    stddev_pop,
    when,
)

from tallyloom.functions.columns import column, unique_column_names
from tallyloom.functions.numeric import finite
from tallyloom.operators.cleaning import column_medians, column_modes, fill_constant
from tallyloom.operators.relational import to_long
from tallyloom.runtime import run_in_parallel


def feature_array(features: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles, or a single zero if there are none."""
    return array(*map(column, features or [lit(0)])).cast("array<double>")


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric columns with no missing values into an MLlib vector."""
    return array_to_vector(feature_array(features))


def indicator_levels(
    df: DataFrame, cols: Sequence[str], drop_first: bool = False
) -> dict[str, tuple[str, str]]:
    """Map indicator names (``column=value``) to ``(column, value)`` for each sorted category."""
    if not cols:
        return {}
    distinct_rows = to_long(df, cols).dropna().distinct().collect()
    pairs = []
    for name in cols:
        values = sorted(row.value for row in distinct_rows if row.column_name == name)
        pairs += [(name, value) for value in (values[1:] if drop_first else values)]
    return dict(zip(unique_column_names(map("=".join, pairs), taken=df.columns), pairs))


def one_hot_encode(
    df: DataFrame, indicators: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a 0/1 column per ``{name: (column, value)}``. Nulls and unknown values encode as zeros."""
    flags = {
        name: column(source).eqNullSafe(value)
        for name, (source, value) in indicators.items()
    }
    return df.select(
        "*", *(flag.cast("int").alias(name) for name, flag in flags.items())
    )


def active_indicators(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``indicators``, a sorted array of ``column=value`` labels that omits reference levels.

    A column's reference level is its smallest value. This is the sparse equivalent of
    :func:`one_hot_encode` with the first level dropped, and supports any cardinality.
    """
    reference_levels = df.select(*(F.min(column(name)) for name in cols)).first()
    labels = [
        when(column(name) > lit(reference), concat(lit(f"{name}="), column(name)))
        for name, reference in zip(cols, reference_levels)
    ]
    return df.withColumn("indicators", sort_array(array_compact(array(*labels))))


@dataclass(frozen=True)
class Encoding:
    """Fitted numeric medians, categorical modes and one-hot indicators (first level dropped)."""

    medians: Mapping[str, float | None]
    modes: Mapping[str, str | None]
    indicators: Mapping[str, tuple[str, str]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> "Encoding":
        """Fit the encoding on ``train_df`` only."""
        jobs = [
            lambda: column_medians(train_df, numeric_cols),
            lambda: column_modes(train_df, categorical_cols),
            lambda: indicator_levels(train_df, categorical_cols, drop_first=True),
        ]
        return cls(*run_in_parallel(train_df.sparkSession, lambda job: job(), jobs))

    @property
    def numbers(self) -> list[str]:
        """The numeric columns with at least one finite value in the training data."""
        return [name for name, median in self.medians.items() if median is not None]

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add the MLlib vector ``features``.

        The vector holds the numeric columns followed by the indicators. Indicators are looked up
        and stored sparsely, so high cardinality does not increase the row size.
        """
        imputed_df = fill_constant(df, {**self.medians, **self.modes})
        if not self.indicators:
            return imputed_df.withColumn("features", feature_vector(self.numbers))
        labels = [concat_ws("=", lit(name), column(name)) for name in self.modes]
        vocabulary = ["=".join(pair) for pair in self.indicators.values()]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "_labels", "_indicators"
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "_indicators"], outputCol="features"
        )
        encoded_df = assembler.transform(
            vectorizer.transform(imputed_df.withColumn("_labels", array(*labels)))
        )
        # Clear the ML attribute metadata to keep the schema small and treat all features as numeric.
        return encoded_df.drop("_labels", "_indicators").withMetadata("features", {})


def scale_vectors(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Divide each component of ``features`` by its population standard deviation in ``train_df``.

    This is standardisation without mean centring. Centring would make sparse vectors dense, and
    has no effect on trees or on linear models with an intercept.
    """
    num_rows = train_df.count()
    if num_rows < 2:
        return df
    variances = (
        train_df.select(Summarizer.variance(col("features"))).first()[0].toArray()
    )
    scale_factors = [
        (variance * (num_rows - 1) / num_rows or 1.0) ** -0.5 for variance in variances
    ]
    scaler = ElementwiseProduct(
        scalingVec=scale_factors, inputCol="_unscaled", outputCol="features"
    )
    return scaler.transform(df.withColumnRenamed("features", "_unscaled")).drop(
        "_unscaled"
    )


def standard_scale(
    df: DataFrame, train_df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Z-score ``cols`` using the mean and population standard deviation from ``train_df``.

    The statistics use finite values only. Constant columns are centred but not scaled, and columns
    with no training values become null.
    """
    value = col("value")
    is_constant = F.min(value) == F.max(value)
    stats_df = (
        to_long(train_df, {name: finite(name) for name in cols})
        .groupBy("column_name")
        .agg(
            when(is_constant, F.min(value)).otherwise(avg(value)).alias("mean"),
            when(is_constant, 1.0).otherwise(stddev_pop(value)).alias("deviation"),
        )
    )
    scaled_cols = dict.fromkeys(cols, lit(None).cast("double"))
    for name, mean, stddev in stats_df.dropna().collect():
        scaled_cols[name] = (finite(name) - mean) / (stddev or 1.0)
    return df.withColumns(scaled_cols)
