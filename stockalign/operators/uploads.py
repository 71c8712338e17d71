"""Validate manually created update files and post their valid lines against the stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, get, least, struct, transform, when

from stockalign.functions.labels import first_match
from stockalign.functions.records import parse_csv_record
from stockalign.functions.text import clean_optional, strip
from stockalign.operators.ordering import with_running_totals
from stockalign.operators.relational import join_on, alias_columns, union_all
from stockalign.schemas import POSITION_KEY, QUANTITY, UPDATE_RECORDS_SCHEMA
from stockalign.scratch import checkpoint_eagerly, materialize_and_check_any
from stockalign.settings import RecordConstants

VALID = "VALID"
NON_ERROR_STATUSES = (VALID, "BLANK", "HEADER")


def validate_uploads(uploads: DataFrame, constants: RecordConstants) -> DataFrame:
    """Add each line's ``status`` and, for a valid line, the position and the ``units`` to remove."""
    raw_line = col("raw_line")
    fields = transform(parse_csv_record(raw_line, len(UPDATE_RECORDS_SCHEMA)), strip)
    parsed = uploads.withColumn("fields", fields).withColumns(
        {
            name: get("fields", index)
            for index, name in enumerate(UPDATE_RECORDS_SCHEMA.names)
        }
    )
    company, depot, item, location, _, units, status, *_ = map(
        col, UPDATE_RECORDS_SCHEMA.names
    )
    validation_rules = [
        (raw_line.isNull() | (strip(raw_line) == ""), "BLANK"),
        (col("fields").isNull(), "MALFORMED"),
        (company == "CONO", "HEADER"),
        (
            (company != str(constants.company)) | (status != str(constants.status)),
            "BAD_CONSTANT",
        ),
        ((depot == "") | (item == "") | (location == ""), "MISSING_CODE"),
        (~units.rlike(r"\A[0-9]{1,12}\z"), "BAD_QUANTITY"),
    ]
    values = {
        "depot": depot,
        "item": item,
        "loc": location,
        "lot": clean_optional("BANO"),
        "units": units.try_cast("long"),
    }
    validated_columns = [
        when(col("status") == VALID, value).alias(name)
        for name, value in values.items()
    ]
    return parsed.withColumn("status", first_match(validation_rules, VALID)).select(
        *uploads.columns, "status", *validated_columns
    )


def post_uploads(valid_lines: DataFrame, positions: DataFrame) -> DataFrame:
    """Post each position's lines in upload order, and return each line's ``outcome`` and ``balance_after``.

    Duplicates of an earlier line in the same file are skipped. A line that exceeds the balance is
    refused, but later, smaller lines can still be posted.
    """
    sort_key = struct("uploaded_at", "line_id").alias("turn")
    lines = valid_lines.select("line_id", "file_name", *POSITION_KEY, "units", sort_key)
    lines = checkpoint_eagerly(
        join_on(
            lines, positions.withColumnRenamed("qty", "opening"), POSITION_KEY, "left"
        )
    )
    opening_balance = col("opening")

    dedup_groups = lines.filter(opening_balance.isNotNull()).groupBy(
        *POSITION_KEY, "opening", "file_name", "units"
    )
    queues = dedup_groups.agg(F.min("turn").alias("turn")).select(
        *POSITION_KEY,
        "turn",
        *alias_columns(
            units=col("units").cast(QUANTITY), balance=opening_balance.cast(QUANTITY)
        ),
    )
    resolved = lines.join(_resolve_posting_queues(queues), "line_id", "left")

    is_posted = col("is_posted")
    running_totals = with_running_totals(
        resolved,
        POSITION_KEY,
        ["turn"],
        spent=when(is_posted, col("units").cast(QUANTITY)),
    )
    outcome = first_match(
        [
            (opening_balance.isNull(), "NO_POSITION"),
            (is_posted.isNull(), "REPEATED"),
            (is_posted, "POSTED"),
        ],
        "REFUSED",
    )
    return running_totals.select(
        "line_id",
        "units",
        *alias_columns(outcome=outcome, balance_after=opening_balance - col("spent")),
    )


def _resolve_posting_queues(queues: DataFrame) -> DataFrame:
    """Return ``line_id`` and ``is_posted`` for every line queued against its position's ``balance``.

    Whether a line is posted depends on all earlier lines, but no queue is collected into a single task.
    Each iteration resolves a prefix of every queue in parallel, and most queues need only one iteration.
    """
    resolved_batches, has_pending = [], True
    while has_pending:
        lines, has_pending = materialize_and_check_any(
            _resolve_queue_prefixes(queues), col("is_posted").isNull()
        )
        resolved_batches.append(
            lines.filter("is_posted IS NOT NULL").select("turn.line_id", "is_posted")
        )
        queues = lines.filter("is_posted IS NULL").drop("is_posted")
    return union_all(resolved_batches)


def _resolve_queue_prefixes(queues: DataFrame) -> DataFrame:
    """Resolve each queue up to a cutoff. Later lines get the remaining balance and stay pending unless they exceed it.

    Two running totals each resolve a prefix exactly, and the longer prefix is used. The first posts all
    lines until one would overdraw the balance. The second bounds the iteration count for queues with
    many such lines: while the balance is at or above a threshold, every line no larger than the threshold
    is posted, and a larger one is refused unless it takes the balance below the threshold without
    overdrawing it. The threshold is the smaller of half the balance (rounded up) and the largest eligible
    line, and units have at most twelve digits, so no queue needs more than about 40 iterations.
    """
    units, balance = col("units"), col("balance")
    eligible_units = when(units <= balance, units)
    max_eligible = queues.groupBy(*POSITION_KEY).agg(
        F.max(eligible_units).alias("largest")
    )
    threshold = least(ceil(balance / 2), col("largest"))
    small_units = when(units <= threshold, units).otherwise(0)
    running_totals = with_running_totals(
        join_on(queues, max_eligible, POSITION_KEY),
        POSITION_KEY,
        ["turn"],
        asked=eligible_units,
        spent=small_units,
    )

    balance_after_all = balance - col("asked")
    balance_after_small = balance - (col("spent") - small_units) - units
    overdraws = (units <= balance) & (balance_after_all < 0)
    crosses_threshold = (balance_after_small >= 0) & (balance_after_small < threshold)
    cutoffs = alias_columns(
        overdraft=F.min(
            when(
                overdraws, struct("turn", (balance_after_all + units).alias("balance"))
            )
        ),
        crossing=F.min(
            when(
                crosses_threshold, struct("turn", balance_after_small.alias("balance"))
            )
        ),
    )
    lines = join_on(
        running_totals,
        running_totals.filter(overdraws | crosses_threshold)
        .groupBy(*POSITION_KEY)
        .agg(*cutoffs),
        POSITION_KEY,
        "left",
    )

    use_overdraft_cutoff = col("overdraft").isNull() | (
        col("overdraft.turn") >= col("crossing.turn")
    )
    cutoff = when(use_overdraft_cutoff, col("overdraft")).otherwise(col("crossing"))
    within_balance = (units <= balance) & (
        when(use_overdraft_cutoff, balance_after_all).otherwise(balance_after_small)
        >= 0
    )
    is_posted = when(
        col("turn") > cutoff["turn"], when(units > cutoff["balance"], False)
    ).otherwise(within_balance)
    return lines.select(
        *POSITION_KEY,
        "turn",
        "units",
        *alias_columns(balance=cutoff["balance"], is_posted=is_posted),
    )
