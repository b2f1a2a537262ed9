"""Data quality checks for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from censario.maps.layers import with_municipality_code
from censario.population.series import select_municipal_rows
from censario.quality import counts, keys
from censario.sources.staging import StagingArea
from censario.sources.tables import read_table, read_tables


def census_count_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the published counts that are missing, zero or inconsistent with their urban and rural subtotals."""
    findings = counts.audit_counts(
        *read_tables(spark, data_dir, "census_history", "census_latest")
    )
    return StagingArea(spark, output_dir).stage("census_count_audit", findings)


def age_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each municipality's age counts with their reported totals and the published census."""
    return counts.reconcile_age_totals(
        *read_tables(spark, data_dir, "age_counts", "census_history", "census_latest")
    )


def unmatched_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the municipality codes that an inner join with the hierarchy would silently drop, for five sources."""
    sources = {
        "census_history": select_municipal_rows(
            read_table(spark, data_dir, "census_history")
        ),
        "census_latest": select_municipal_rows(
            read_table(spark, data_dir, "census_latest")
        ),
        "age_counts": read_table(spark, data_dir, "age_counts"),
        "schools": read_table(spark, data_dir, "schools").selectExpr(
            "co_municipio AS munic_co"
        ),
        "boundaries": with_municipality_code(read_table(spark, data_dir, "boundaries")),
    }
    findings = keys.unmatched_codes(read_table(spark, data_dir, "territory"), sources)
    return StagingArea(spark, output_dir).stage("unmatched_codes", findings)


def name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names in the age counts that a join on code and name would drop, with the type of mismatch."""
    return keys.find_name_mismatches(
        *read_tables(spark, data_dir, "age_counts", "territory")
    )
