"""The asset registry: both inventory layers merged into one clean table.

Each layer is renamed onto the standard asset columns and tagged with its
source. Service meters, rows without a usable position and repeated ids are
left out; the first valid row of an id wins, in registry order (layer, file,
sheet row). De-duplication is a grouped minimum, so partial aggregation
absorbs ids that repeat many times (such as all null ids of a layer).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from luxrank.functions.geo import haversine_ft
from luxrank.functions.parsing import strip_space
from luxrank.sources.layers import ATTRIBUTE_COLUMNS, LAYERS, TRAFFIC_LAYER, LayerSpec
from luxrank.sources.tables import require_columns

KEY = ["asset_source", "asset_id"]
ORDER = ["layer_no", "source_file", "source_row"]
REGISTRY_COLUMNS = [
    "asset_source",
    "asset_id",
    "asset_latitude",
    "asset_longitude",
    "layer_no",
    "source_file",
    "source_row",
    *(name for name, _ in ATTRIBUTE_COLUMNS),
]
REJECT_REASONS = ("service_meter", "missing_coordinate", "coordinate_out_of_range", "duplicate_id")
_NULL_ID = "nan"


def _id_text(df: DataFrame, column: str) -> Column:
    """Asset id as exact text; whole numbers print without a fraction; null is 'nan'."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        text = c
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        whole = F.when(c == F.floor(c), F.floor(c).cast("string"))
        text = F.when(~F.isnan(c), whole.otherwise(c.cast("string")))
    elif isinstance(dtype, T.DecimalType):
        text = F.when(c == F.floor(c), F.floor(c).cast("string")).otherwise(c.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(_NULL_ID))


def is_excluded(text: Column, phrase: str) -> Column:
    """True when the trimmed text contains the phrase in any case; null text is kept."""
    return F.coalesce(F.lower(strip_space(text)).contains(phrase.lower()), F.lit(False))


def exclude_service_meters(traffic: DataFrame, spec: LayerSpec = TRAFFIC_LAYER) -> DataFrame:
    """Traffic rows that are not service meters, with the subtype trimmed."""
    column, phrase = spec.exclude
    require_columns((spec.source, traffic, [column]))
    trimmed = traffic.withColumn(column, strip_space(column))
    return trimmed.filter(~is_excluded(F.col(column), phrase))


def _tagged_layer(df: DataFrame, spec: LayerSpec) -> DataFrame:
    """Standard columns plus ``_reject``: why the row leaves the registry, if it does."""
    require_columns((spec.source, df, spec.required))
    lat = F.col(spec.lat_column).try_cast("double")
    lon = F.col(spec.lon_column).try_cast("double")
    attrs = {}
    for name, dtype in ATTRIBUTE_COLUMNS:
        if (name, dtype) in spec.attributes and name in df.columns:
            value = F.col(name).try_cast(dtype)
            if spec.exclude and name == spec.exclude[0]:
                value = strip_space(value)
            attrs[name] = value
        else:
            attrs[name] = F.lit(None).cast(dtype)
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    outside = ~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
    reason = F.when(missing, "missing_coordinate").when(outside, "coordinate_out_of_range")
    if spec.exclude:
        reason = F.when(is_excluded(F.col(spec.exclude[0]), spec.exclude[1]), "service_meter").otherwise(
            reason
        )
    source_file = F.col("source_file") if "source_file" in df.columns else F.lit("")
    source_row = F.col("source_row").try_cast("long") if "source_row" in df.columns else F.lit(None)
    return df.select(
        F.lit(spec.source).alias("asset_source"),
        _id_text(df, spec.id_column).alias("asset_id"),
        lat.alias("asset_latitude"),
        lon.alias("asset_longitude"),
        F.lit(spec.layer_no).cast("int").alias("layer_no"),
        source_file.cast("string").alias("source_file"),
        source_row.cast("long").alias("source_row"),
        *(attrs[name].alias(name) for name, _ in ATTRIBUTE_COLUMNS),
        reason.alias("_reject"),
    )


def tagged_layers(layers: Sequence[tuple[DataFrame, LayerSpec]]) -> DataFrame:
    """All layer rows in standard columns, tagged with their reject reason."""
    tagged = [_tagged_layer(df, spec) for df, spec in layers]
    out = tagged[0]
    for other in tagged[1:]:
        out = out.unionByName(other)
    return out


def standardize_layers(layers: Sequence[tuple[DataFrame, LayerSpec]]) -> DataFrame:
    """Both layers stacked in standard columns, service meters dropped, nothing else."""
    tagged = tagged_layers(layers)
    kept = tagged.filter(F.coalesce(F.col("_reject") != "service_meter", F.lit(True)))
    return kept.select(*REGISTRY_COLUMNS)


def _first_per_asset(valid: DataFrame) -> DataFrame:
    """The first valid row of each (asset_source, asset_id) in registry order."""
    payload = [c for c in REGISTRY_COLUMNS if c not in KEY]
    ordered = F.struct(*(F.col(c) for c in ORDER), *(F.col(c) for c in payload if c not in ORDER))
    first = valid.groupBy(*KEY).agg(F.min(ordered).alias("_first"))
    return first.select(*KEY, *(F.col(f"_first.{c}").alias(c) for c in payload)).select(
        *REGISTRY_COLUMNS
    )


def build_registry(layers: Sequence[tuple[DataFrame, LayerSpec]]) -> DataFrame:
    """One row per (asset_source, asset_id): the first valid row in registry order."""
    valid = tagged_layers(layers).filter(F.col("_reject").isNull())
    return _first_per_asset(valid)


def registry_rejects(layers: Sequence[tuple[DataFrame, LayerSpec]]) -> DataFrame:
    """Every layer row the registry leaves out, with the first reason that applies.

    Repeated ids are told apart by ``source_file`` and ``source_row``, so both are required.
    """
    require_columns(*((spec.source, df, ("source_file", "source_row")) for df, spec in layers))
    tagged = tagged_layers(layers)
    registry = _first_per_asset(tagged.filter(F.col("_reject").isNull()))
    row_key = ["asset_source", "source_file", "source_row"]
    duplicates = (
        tagged.filter(F.col("_reject").isNull())
        .join(registry.select(*row_key), on=row_key, how="left_anti")
        .withColumn("_reject", F.lit("duplicate_id"))
    )
    dropped = tagged.filter(F.col("_reject").isNotNull()).unionByName(duplicates)
    return dropped.select(
        "asset_source",
        "asset_id",
        F.col("asset_latitude").alias("lat_"),
        F.col("asset_longitude").alias("long_"),
        "source_file",
        "source_row",
        F.col("_reject").alias("reason"),
    )


def registry_funnel(layers: Sequence[tuple[DataFrame, LayerSpec]]) -> DataFrame:
    """Per layer: rows read, rows dropped by each rule, and rows kept."""
    tagged = tagged_layers(layers)
    registry = _first_per_asset(tagged.filter(F.col("_reject").isNull()))
    reason = F.col("_reject")
    counts = tagged.groupBy("asset_source").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(reason == "service_meter").alias("service_meter_rows"),
        F.count_if(reason == "missing_coordinate").alias("missing_coordinate_rows"),
        F.count_if(reason == "coordinate_out_of_range").alias("out_of_range_rows"),
        F.count_if(reason.isNull()).alias("_valid_rows"),
    )
    kept = registry.groupBy("asset_source").agg(F.count(F.lit(1)).alias("kept_rows"))
    spark = tagged.sparkSession
    sources = spark.createDataFrame([(spec.source,) for _, spec in layers], "asset_source string")
    zero = F.lit(0).cast("long")
    joined = sources.join(counts, "asset_source", "left").join(kept, "asset_source", "left")
    valid = F.coalesce(F.col("_valid_rows"), zero)
    kept_rows = F.coalesce(F.col("kept_rows"), zero)
    return joined.select(
        "asset_source",
        F.coalesce(F.col("rows_read"), zero).alias("rows_read"),
        F.coalesce(F.col("service_meter_rows"), zero).alias("service_meter_rows"),
        F.coalesce(F.col("missing_coordinate_rows"), zero).alias("missing_coordinate_rows"),
        F.coalesce(F.col("out_of_range_rows"), zero).alias("out_of_range_rows"),
        (valid - kept_rows).alias("duplicate_rows"),
        kept_rows.alias("kept_rows"),
    )


def shared_asset_ids(registry: DataFrame) -> DataFrame:
    """Ids used by both layers, with both positions and their separation."""
    streetlights, traffic = (
        registry.filter(F.col("asset_source") == spec.source).select(
            "asset_id",
            F.col("asset_latitude").alias(f"{prefix}_latitude"),
            F.col("asset_longitude").alias(f"{prefix}_longitude"),
        )
        for spec, prefix in zip(LAYERS, ("streetlight", "traffic"))
    )
    both = streetlights.join(traffic, "asset_id")
    return both.withColumn(
        "separation_ft",
        haversine_ft(
            F.col("streetlight_latitude"),
            F.col("streetlight_longitude"),
            F.col("traffic_latitude"),
            F.col("traffic_longitude"),
        ),
    )


def co_located_assets(registry: DataFrame) -> DataFrame:
    """Assets standing exactly where an earlier registry asset stands."""
    point = ["asset_latitude", "asset_longitude"]
    order = F.struct(*(F.col(c) for c in ORDER), F.col("asset_source"), F.col("asset_id"))
    firsts = registry.groupBy(*point).agg(F.min(order).alias("_first"))
    joined = registry.join(firsts, on=point)
    shadowed = joined.filter(
        (F.col("asset_source") != F.col("_first.asset_source")) | (F.col("asset_id") != F.col("_first.asset_id"))
    )
    return shadowed.select(
        F.col("asset_source").alias("shadowed_source"),
        F.col("asset_id").alias("shadowed_id"),
        F.col("_first.asset_source").alias("first_source"),
        F.col("_first.asset_id").alias("first_id"),
        F.col("asset_latitude").alias("latitude"),
        F.col("asset_longitude").alias("longitude"),
    )
