"""Evaluate deliveries end to end and recommend whether to onboard them."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.checks import has_error_code
from feedgate.functions.numbers import percent
from feedgate.operators.unions import union_all
from feedgate.plans.partner.customers import customer_json, judge_customers
from feedgate.plans.partner.events import validate_parsed_events, parse_events
from feedgate.plans.partner.mapping import POSITION
from feedgate.plans.partner.profiles import (
    profile_input_columns,
    profile_customer_columns,
    profile_parsed_events,
)
from feedgate.plans.partner.summaries import CUSTOMER_CODES, EVENT_CODES, union_datasets
from feedgate.runs import run_concurrently
from feedgate.sources.csv_files import CsvFeed, extra_columns
from feedgate.sources.feeds import read_partner_customers, read_partner_events
from feedgate.storage.paths import join_path
from feedgate.storage.releases import new_release
from feedgate.storage.scratch import materialize

_RECORD_MEMBER = ',"record":'


@dataclass(frozen=True)
class EvaluationFiles:
    """The JSON Lines output of an evaluation.

    `DATASET/outcome=accepted` and `DATASET/outcome=rejected` hold one line per record, with its
    delivery id, line number, error codes and normalised content. The report has one document per
    delivery in `report/deliveries` and one line per delivery and column in `report/profiles`.
    Unreadable customer files are listed in `_file_faults`.
    """

    spark: SparkSession
    root: str

    def write_records(self, dataset: str, validated: DataFrame) -> None:
        """Write validated rows partitioned by outcome. `record` must be a JSON string or null."""
        header = F.to_json(F.struct("delivery_id", "line_number", "error_codes"))
        record = F.coalesce("record", F.lit("null"))
        line = F.concat(
            F.rtrim(header, F.lit("}")), F.lit(_RECORD_MEMBER), record, F.lit("}")
        )
        outcome = F.when(F.col("accepted"), "accepted").otherwise("rejected")
        lines = validated.select(line.alias("line"), outcome.alias("outcome"))
        lines.write.partitionBy("outcome").text(join_path(self.root, dataset))

    def read_records(self, dataset: str) -> DataFrame:
        """Read a dataset's rows with an `accepted` column. The dataset may be empty.

        `record` is extracted as a substring, because the JSON reader would convert its numbers to
        doubles. The numeric fields and error codes before it need no JSON parsing either. Slicing
        by byte offset avoids scanning every character.
        """
        lines = self.spark.read.text(join_path(self.root, dataset))
        outcome = F.col("outcome") if "outcome" in lines.columns else F.lit("")
        position_columns = (
            F.regexp_extract("header", rf'"{name}":(-?\d+)', 1)
            .try_cast("bigint")
            .alias(name)
            for name in POSITION
        )
        error_codes = F.regexp_extract_all(
            F.substring_index("header", "[", -1), F.lit('"([^"]++)"')
        )
        start = F.octet_length("header") + len(_RECORD_MEMBER) + 1
        record = F.substring(
            F.col("value").cast("binary"), start, F.octet_length("value") - start
        )
        return lines.withColumn(
            "header", F.substring_index("value", _RECORD_MEMBER, 1)
        ).select(
            *position_columns,
            error_codes.alias("error_codes"),
            record.cast("string").alias("record"),
            (outcome == "accepted").alias("accepted"),
        )

    def write_report(self, section: str, df: DataFrame) -> None:
        """Write one section of the report."""
        df.write.json(join_path(self.root, "report", section))


def evaluate_deliveries(
    spark: SparkSession, customers_path: str, events_path: str, output_dir: str
) -> DataFrame:
    """Validate customers and events, publish the `EvaluationFiles` and return the assessment."""
    feed = read_partner_customers(spark, customers_path)
    lines = read_partner_events(spark, events_path)
    with new_release(spark, output_dir) as release:
        return write_evaluation(feed, lines, EvaluationFiles(spark, release))


def write_evaluation(
    feed: CsvFeed, lines: DataFrame, files: EvaluationFiles
) -> DataFrame:
    """Write all evaluation files for the raw customer records and event lines.

    Returns the result of `assess_deliveries` without the rejection reasons. Each line is parsed
    once and validated on a narrow projection. The output files, counts and profiles reuse the
    materialized parsing and validation results.
    """
    spark, records = files.spark, feed.records
    feed.write_faults(files.root)
    customers, parsed_events = run_concurrently(
        spark,
        lambda: materialize(
            judge_customers(records).drop("received"), "judged_customers"
        ),
        lambda: materialize(
            parse_events(lines, "record", **profile_input_columns()), "parsed_events"
        ),
    )

    def write_delivery_report(event_results: DataFrame) -> DataFrame:
        assessment = materialize(
            assess_deliveries(records, lines, customers, event_results), "assessment"
        )
        files.write_report("deliveries", _build_report(assessment))
        return assessment.drop("customer_reasons", "event_reasons")

    def validate_and_write_events() -> DataFrame:
        validated = validate_parsed_events(parsed_events, customers.where("accepted"))
        event_results = materialize(count_event_results(validated), "event_verdicts")
        assessment, _ = run_concurrently(
            spark,
            lambda: write_delivery_report(event_results),
            lambda: files.write_records(
                "events", _join_validation_results(parsed_events, event_results)
            ),
        )
        return assessment

    assessment, *_ = run_concurrently(
        spark,
        validate_and_write_events,
        lambda: files.write_records("customers", _with_record_json(customers)),
        lambda: files.write_report("profiles", _build_profiles(records, parsed_events)),
    )
    return assessment


def count_event_results(events: DataFrame) -> DataFrame:
    """Return one row per rejected line, and one per customer with its `count` of accepted lines."""
    rejected_line_number = F.when(~F.col("accepted"), F.col("line_number")).alias(
        "line_number"
    )
    result_columns = (
        "customer_id",
        "is_object",
        "is_known_customer",
        "error_codes",
        "accepted",
    )
    return events.groupBy("delivery_id", rejected_line_number, *result_columns).count()


def assess_deliveries(
    records: DataFrame, lines: DataFrame, customers: DataFrame, event_results: DataFrame
) -> DataFrame:
    """Return counts, coverage, reconciliation, recommendation and rejection reasons per delivery.

    Raw rows are counted independently of the validated `customers` and of `event_results`, the
    output of `count_event_results`. Coverage includes every parsed event with a customer id,
    whether or not it is accepted.
    """
    accepted = F.col("accepted")
    is_known_customer = F.col("is_known_customer")
    matched_customer_id = F.when(is_known_customer, F.col("customer_id")).alias(
        "matched"
    )
    count_conditions = {
        "parsed_events": F.col("is_object"),
        "accepted_events": accepted,
        "rejected_events": ~accepted,
        "mentions": F.col("customer_id").isNotNull(),
        "matches": is_known_customer,
    }
    line_counts = (
        F.when(condition, F.col("count")).alias(name)
        for name, condition in count_conditions.items()
    )
    partial_counts = union_all(
        [
            records.select("delivery_id", F.lit(1).alias("customer_records")),
            lines.groupBy("delivery_id").agg(F.count("*").alias("event_lines")),
            customers.select(
                "delivery_id",
                "error_codes",
                F.when(accepted, 1).alias("accepted_customers"),
                F.when(~accepted, 1).alias("rejected_customers"),
            ),
            event_results.select(
                "delivery_id", "error_codes", matched_customer_id, *line_counts
            ),
        ]
    )
    count_columns = partial_counts.drop("delivery_id", "error_codes", "matched").columns
    totals = partial_counts.groupBy("delivery_id").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
        F.count_distinct("matched").alias("active"),
        _reason_counts(CUSTOMER_CODES, "rejected_customers").alias("customer_reasons"),
        _reason_counts(EVENT_CODES, "rejected_events").alias("event_reasons"),
    )
    rejected_count = F.col("rejected_customers") + F.col("rejected_events")
    return totals.select(
        "delivery_id",
        "customer_records",
        "accepted_customers",
        "rejected_customers",
        "event_lines",
        "parsed_events",
        "accepted_events",
        "rejected_events",
        F.col("active").alias("customers_with_activity"),
        percent(F.col("active"), F.col("accepted_customers")).alias("activity_percent"),
        percent(F.col("matches"), F.col("mentions")).alias("match_percent"),
        (_customer_counts_reconcile() & _event_counts_reconcile()).alias("balanced"),
        build_recommendation(
            F.col("accepted_customers"), F.col("accepted_events"), rejected_count
        ),
        "customer_reasons",
        "event_reasons",
    )


def build_recommendation(
    accepted_customers: Column, accepted_events: Column, rejected_count: Column
) -> Column:
    """Build the `recommendation` column.

    It is `stop` if either file has no accepted records, `proceed_with_conditions` if any record is
    rejected, and `proceed` otherwise.
    """
    return (
        F.when((accepted_customers == 0) | (accepted_events == 0), "stop")
        .when(rejected_count > 0, "proceed_with_conditions")
        .otherwise("proceed")
        .alias("recommendation")
    )


def _reason_counts(error_codes: Iterable[str], count_column: str) -> Column:
    """Aggregate into a map from each error code present to the sum of its rows' `count_column`."""
    sorted_codes = sorted(error_codes)
    counts = F.array(
        *(
            F.sum(F.when(has_error_code(code), F.col(count_column)))
            for code in sorted_codes
        )
    )
    return F.map_filter(
        F.map_from_arrays(F.lit(sorted_codes), counts), lambda _, count: count > 0
    )


def _customer_counts_reconcile() -> Column:
    return F.col("customer_records") == F.col("accepted_customers") + F.col(
        "rejected_customers"
    )


def _event_counts_reconcile() -> Column:
    return F.col("event_lines") == F.col("accepted_events") + F.col("rejected_events")


def _with_record_json(customers: DataFrame) -> DataFrame:
    return customers.withColumn("record", customer_json(*extra_columns(customers)))


def _join_validation_results(
    parsed_events: DataFrame, event_results: DataFrame
) -> DataFrame:
    """Join only the rejections, which avoids shuffling the events unless many are rejected."""
    rejections = event_results.where("not accepted").select(*POSITION, "error_codes")
    return parsed_events.join(rejections, POSITION, "left").withColumns(
        {
            "accepted": F.isnull("error_codes"),
            "error_codes": F.coalesce("error_codes", F.array()),
        }
    )


def _build_profiles(records: DataFrame, parsed_events: DataFrame) -> DataFrame:
    return union_datasets(
        profile_customer_columns(records),
        profile_parsed_events(parsed_events).withColumnRenamed(
            "member_name", "column_name"
        ),
        "delivery_id",
        "column_name",
        "null_count",
        "distinct_count",
    )


def _build_report(assessment: DataFrame) -> DataFrame:
    return assessment.select(
        "delivery_id",
        F.struct(
            F.col("customer_records").alias("input_records"),
            F.col("accepted_customers").alias("accepted_records"),
            F.col("rejected_customers").alias("rejected_records"),
            F.col("customer_reasons").alias("rejection_counts"),
        ).alias("customers"),
        F.struct(
            F.col("event_lines").alias("input_lines"),
            F.col("parsed_events").alias("parsed_records"),
            F.col("accepted_events").alias("accepted_records"),
            F.col("rejected_events").alias("rejected_records"),
            F.col("event_reasons").alias("rejection_counts"),
        ).alias("events"),
        F.struct(
            F.col("accepted_customers").alias("valid_customers"),
            "customers_with_activity",
            F.col("activity_percent").alias("customer_activity_rate_percent"),
            F.col("match_percent").alias("event_customer_match_rate_percent"),
        ).alias("coverage"),
        F.struct(
            _customer_counts_reconcile().alias("customers_balance"),
            _event_counts_reconcile().alias("events_balance"),
        ).alias("reconciliation"),
        "recommendation",
    )
