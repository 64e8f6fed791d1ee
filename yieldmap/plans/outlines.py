"""Load, validate and repair postcode boundaries for the map jobs. All rejected records are reported."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json, try_element_at, when

from yieldmap.functions.evaluation import evaluate_struct_once
from yieldmap.functions.rings import compute_planar_metrics
from yieldmap.operators.repairing import NO_FAULT, repair_geometries
from yieldmap.sources.geojson import to_geojson_geometry, read_features
from yieldmap.sources.stages import Stages
from yieldmap.sources.tables import read_table
from yieldmap.workspace import stored

log = logging.getLogger(__name__)


def stage_boundary_files(
    paths: str | list[str], stages: Stages, postcode_property: str = "postcode"
) -> DataFrame:
    """Write the features of GeoJSON files to ``outlines_loaded``, with their ``postcode`` and ``polygons`` in degrees.

    Unreadable files and lines, and unknown coordinate systems, are recorded in ``outlines_unreadable`` and logged.
    """
    features = stored(read_features(stages.spark, paths), "features")
    postcode = try_element_at("properties", lit(postcode_property))
    loaded_df = (
        features.filter(col("problem").isNull())
        .withColumn("postcode", postcode)
        .drop("problem", "text")
    )
    unreadable_df = features.dropna(subset="problem").select(
        "source_file", "value_no", "problem", "text"
    )
    loaded_df, unreadable_df = stages.write_all(
        {"outlines_loaded": loaded_df, "outlines_unreadable": unreadable_df}
    )
    _log_issue_counts(unreadable_df, "problem", stages.path("outlines_unreadable"))
    return loaded_df


def stage_valid_boundaries(
    areas: DataFrame, stages: Stages
) -> tuple[DataFrame, DataFrame]:
    """Write valid and repaired boundaries to ``outlines_usable`` and null geometries to ``outlines_quarantine``.

    Both tables include a ``fault`` column, and the count of each fault type is logged.
    """
    repaired_df = stored(repair_geometries(areas), "repaired")
    has_geometry = col("polygons").isNotNull()
    _log_issue_counts(
        repaired_df.filter(col("fault") != NO_FAULT),
        "fault",
        stages.path("outlines_{usable,quarantine}"),
    )
    tables = {
        "outlines_usable": repaired_df.filter(has_geometry),
        "outlines_quarantine": repaired_df.filter(~has_geometry),
    }
    valid_df, quarantined_df = stages.write_all(tables)
    return valid_df, quarantined_df


def build_repair_report(areas: DataFrame, stages: Stages) -> DataFrame:
    """Repair and stage the boundaries, and return each one's fault, valid GeoJSON geometry and geometry metrics."""
    boundaries = DataFrame.union(*stage_valid_boundaries(areas, stages))
    polygons = col("polygons")
    geojson = when(polygons.isNotNull(), to_json(to_geojson_geometry(polygons)))
    metrics = evaluate_struct_once(compute_planar_metrics(polygons))
    return boundaries.select(
        "feature_id", "postcode", "fault", geojson.alias("geojson"), metrics
    )


def check_postcode_outlines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the stored postcode boundaries, report any faults, and stage valid geometries for the map jobs."""
    return build_repair_report(
        read_table(spark, data_dir, "postcode_areas"), Stages.at(spark, work_dir)
    )


def _log_issue_counts(df: DataFrame, reason_col: str, output_path: str) -> None:
    if counts := sorted(df.groupBy(reason_col).count().collect()):
        log.warning(
            "Outlines by %s: %s. See %s.",
            reason_col,
            ", ".join(f"{reason} ({n})" for reason, n in counts),
            output_path,
        )
