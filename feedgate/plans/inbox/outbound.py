"""Export each partner's customer list using the same protocol as inbound deliveries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.csv import format_csv_record
from feedgate.functions.numbers import floor_divide
from feedgate.functions.times import format_utc_timestamp
from feedgate.operators.ordered import with_row_number
from feedgate.plans.inbox.file_schema import (
    CHECKSUM_SUFFIX,
    CUSTOMER_FILES,
    MARKER_SUFFIX,
)
from feedgate.plans.inbox.stages import in_partner_folder
from feedgate.storage.objects import repartition_for_io, write_objects
from feedgate.storage.paths import join_path
from feedgate.storage.releases import new_release
from feedgate.storage.scratch import materialize


def render_files(
    customers: DataFrame, delivery_date: date, records_per_file: int
) -> DataFrame:
    """Split each partner's customers, sorted by ID, into byte-for-byte reproducible CSV files.

    Each task holds one file's records at a time, regardless of how many customers a partner has.
    """
    line = format_csv_record(
        F.col("customer_id"),
        F.col("email"),
        F.col("country"),
        F.col("consent").cast("string"),
        format_utc_timestamp("updated_at"),
    )
    lines = customers.select("partner_id", "customer_id", line.alias("line"))
    batch = floor_divide(F.col("position") - 1, records_per_file) + 1
    file_name = F.format_string(
        f"{CUSTOMER_FILES.dataset}_{delivery_date:%Y%m%d}_batch%03d.csv", "batch"
    )
    header = F.lit(",".join(CUSTOMER_FILES.columns))
    return (
        with_row_number(lines, ["partner_id"], ["customer_id"], "position")
        .groupBy("partner_id", batch.alias("batch"))
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "line"))).alias("records")
        )
        .select(
            "partner_id",
            file_name.alias("file_name"),
            F.size("records").cast("bigint").alias("record_count"),
            F.concat_ws("\n", header, "records.line", F.lit(""))
            .cast("binary")
            .alias("content"),
        )
        .withColumn("size_bytes", F.length("content").cast("bigint"))
        .withColumn("sha256", F.sha2("content", 256))
    )


def deliver(
    customers: DataFrame,
    output_dir: str,
    delivery_date: date,
    records_per_file: int = 500,
) -> DataFrame:
    """Write data and checksum files to partner directories, then the manifest, then the markers.

    A completion marker guarantees that the data, checksums and manifest are present. The manifest
    is written as JSON Lines to the release's `manifest` directory and returned.
    """
    files = materialize(
        render_files(customers, delivery_date, records_per_file), "outbound"
    )

    def build_objects(suffix: str, content: Column) -> DataFrame:
        key = in_partner_folder(F.concat("file_name", F.lit(suffix)))
        objects = files.select(
            F.array(key).alias("keys"), content.cast("binary").alias("content")
        )
        return repartition_for_io(objects, "keys")

    checksums = build_objects(
        CHECKSUM_SUFFIX, F.format_string("%s  %s\n", "sha256", "file_name")
    )
    manifest = files.drop("content")
    with new_release(customers.sparkSession, output_dir) as release_path:
        write_objects(
            build_objects("", F.col("content")).union(checksums), release_path
        )
        manifest.write.json(join_path(release_path, "manifest"))
        write_objects(build_objects(MARKER_SUFFIX, F.lit("")), release_path)
    return manifest
