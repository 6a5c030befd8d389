"""The import planner: what importing received files onto a stored ledger does.

Importing files one after another only matters through "who came first":

* a (batch_ref_num, batch_date) pair belongs to its stored merchant, else to
  the mid of its first valid record in import order; records of other mids
  with that pair are rejected as ``batch_conflict``;
* a merchant not yet stored is added once, named by a record of the import
  that first brings it.

Both are minima over an order key, so the whole run is planned with
aggregations and joins instead of a loop over files. Valid records are first
pre-aggregated into *claims*: one row per (file, reason, mid, name, ref, date)
with counts, amount sums and first/last record. Ownership, conflicts, per-file
counts and new merchants all come from the claims, so the raw records are
scanned once for them; only per-record outputs (rejects with their text,
loaded transactions) join the records again, on batch keys.

Three modes share the planner:

``SEQUENTIAL``  files in (received_at, file_id) order, each its own import;
                a new merchant is named by its last valid record in the first
                file that brings it.
``FOLDER``      all files form one import in (received_at, file_id, record_no)
                order; a new merchant is named by its last valid record.
``ALONE``       every file is imported by itself onto the stored ledger.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ..functions.conform import batch_key, utc_month
from ..operators.keys import assign_new_ids, max_id, with_dense_index, with_running_offset
from ..operators.mapping import conformed_records, file_headers
from ..schema import REJECT_REASONS, TOTAL_TYPE, VALUE_REASONS
from ..session import materialize
from ..sources.tables import Ledger, Reports

SEQUENTIAL = "sequential"
FOLDER = "folder"
ALONE = "alone"
MODES = (SEQUENTIAL, FOLDER, ALONE)

SCOPE = "_scope"
PAIR = ["batch_ref_num", "batch_date"]


class ImportPlan:
    """Lazily built DataFrames describing one import run. Nothing is written."""

    def __init__(self, reports: Reports, ledger: Ledger, mode: str = SEQUENTIAL,
                 file_ids: list[str] | DataFrame | None = None, per_record: bool = True):
        """``per_record=False`` for plans that only need per-file or per-batch results:
        the records are then aggregated straight from the parse and never written."""
        if mode not in MODES:
            raise ValueError(f"unknown import mode {mode!r}")
        self.mode = mode
        self.per_record = per_record
        self.ledger = ledger
        files = reports.files
        if isinstance(file_ids, DataFrame):
            files = files.join(file_ids.select("file_id"), "file_id", "left_semi")
        elif file_ids is not None:
            files = files.where(F.col("file_id").isin(list(file_ids)))
        self.reports = Reports(files, reports.lines)
        self.scope = F.col("file_id") if mode == ALONE else F.lit("*")

    # ------------------------------------------------------------------ inputs
    @cached_property
    def headers(self) -> DataFrame:
        """Per file: header check result and field positions (one small row per file, stored once)."""
        return materialize(file_headers(self.reports), "headers")

    @cached_property
    def records(self) -> DataFrame:
        """Conformed records of files passing the header check, with scope; those with a reason keep their raw text.

        Claims, rejects and loaded rows all read them, so they are parsed and
        checked once and written to the work folder. The text of a valid record
        would double its size there, and only conflicts need it again.
        """
        keep = ("received_at", "sender", "text") if self.per_record else ("received_at", "sender")
        rec = conformed_records(self.reports, self.headers, keep=keep).withColumn(SCOPE, self.scope)
        if not self.per_record:
            return rec
        return materialize(rec.withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text"))), "records", "zstd")

    @cached_property
    def valid_records(self) -> DataFrame:
        return self.records.where(F.col("reason").isNull())

    @cached_property
    def claims(self) -> DataFrame:
        """Records pre-aggregated per (scope, file, reason, mid, name, ref, date).

        Ownership, conflicts, counts and merchant names all derive from this
        table, so it is written to the work folder once and the records are
        parsed once for all of them. The name is a key, because picking the
        last one here would have every task sort its records.
        """
        claims = self.records.groupBy(SCOPE, "file_id", "received_at", "sender", "reason", "mid", "name", *PAIR).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("amount"),
            F.min("record_no").alias("first_record"),
            F.max("record_no").alias("last_record"))
        return materialize(claims, "claims")

    # --------------------------------------------------------------- batches
    @cached_property
    def stored_pairs(self) -> DataFrame:
        """Stored (ref, date) pairs with their owner's ext id and the batch's ids."""
        m = self.ledger.merchants.select(F.col("id").alias("merchant_id"), F.col("ext_merchant_id"))
        b = self.ledger.batches.join(m, "merchant_id", "left")
        return b.groupBy(*PAIR).agg(
            F.min_by("ext_merchant_id", "id").alias("stored_mid"),
            F.min_by("batch_id", "id").alias("stored_key"),
            F.min("id").alias("stored_batch_id"))

    @cached_property
    def owners(self) -> DataFrame:
        """Per (scope, ref, date) claimed by a valid record: the owning mid and whether it was stored."""
        first = (self.claims.where(F.col("reason").isNull())
                 .groupBy(SCOPE, *PAIR)
                 .agg(F.min(F.struct("received_at", "file_id", "first_record", "mid")).alias("first")))
        owners = first.join(self.stored_pairs, PAIR, "left").select(
            SCOPE, *PAIR,
            F.coalesce("stored_mid", "first.mid").alias("owner_mid"),
            F.col("stored_mid").isNotNull().alias("stored"),
            "stored_batch_id", "stored_key",
            F.col("first.received_at").alias("first_received_at"),
            F.col("first.file_id").alias("first_file_id"),
            F.col("first.first_record").alias("first_record"))
        return materialize(owners, "owners") if self.per_record else owners

    @cached_property
    def judged_claims(self) -> DataFrame:
        """Every claim with its final status: a reject reason, or NULL when loaded."""
        bad = self.claims.where(F.col("reason").isNotNull()).withColumn("status", F.col("reason"))
        good = (self.claims.where(F.col("reason").isNull())
                .join(self.owners.select(SCOPE, *PAIR, "owner_mid", "stored"), [SCOPE, *PAIR])
                .withColumn("status", F.when(F.col("mid") != F.col("owner_mid"), F.lit("batch_conflict")))
                .drop("owner_mid", "stored"))
        return bad.unionByName(good)

    @cached_property
    def decisions(self) -> DataFrame:
        """What happens to the valid records of each (scope, mid, ref, date): a conflict, or a stored or new batch."""
        claimed = self.claims.where(F.col("reason").isNull()).select(SCOPE, "mid", *PAIR).distinct()
        decisions = claimed.join(self.owners.select(SCOPE, *PAIR, "owner_mid", "stored_batch_id"), [SCOPE, *PAIR]).select(
            SCOPE, "mid", *PAIR, "stored_batch_id", (F.col("mid") != F.col("owner_mid")).alias("conflict"))
        return materialize(decisions, "decisions") if self.per_record else decisions

    @cached_property
    def new_batches(self) -> DataFrame:
        """Per scope: pairs not stored, owned by their first claimant; text key mid_ref_date."""
        return (self.owners.where(~F.col("stored"))
                .select(SCOPE, F.col("owner_mid").alias("ext_merchant_id"), *PAIR,
                        batch_key(F.col("owner_mid"), F.col("batch_ref_num"), F.col("batch_date")).alias("batch_id"),
                        "first_received_at", "first_file_id", "first_record"))

    # ------------------------------------------------------------- merchants
    @cached_property
    def incoming_merchants(self) -> DataFrame:
        """Per (scope, mid): the name the import gives it and the file that first brings it."""
        per_file = (self.claims.where(F.col("reason").isNull())
                    .groupBy(SCOPE, "file_id", "received_at", "mid")
                    .agg(F.max_by("name", "last_record").alias("name"),
                         F.max("last_record").alias("last_record")))
        if self.mode == FOLDER:
            name = F.max_by("name", F.struct("received_at", "file_id", "last_record"))
        else:
            name = F.min_by("name", F.struct("received_at", "file_id"))
        return per_file.groupBy(SCOPE, "mid").agg(
            name.alias("name"),
            F.min_by("file_id", F.struct("received_at", "file_id")).alias("first_file_id"),
            F.min(F.struct("received_at", "file_id")).alias("_first"))

    @cached_property
    def new_merchants(self) -> DataFrame:
        """Per scope: incoming mids that are not stored, with their incoming name."""
        stored = self.ledger.merchants.select(F.col("ext_merchant_id").alias("mid"))
        return (self.incoming_merchants.join(stored, "mid", "left_anti")
                .select(SCOPE, F.col("mid").alias("ext_merchant_id"), "name", "first_file_id", "_first"))

    # ------------------------------------------------------------- counts
    @cached_property
    def file_counts(self) -> DataFrame:
        """Per file passing the header check: records read, loaded, rejected per reason, loaded amount."""
        per = self.judged_claims.groupBy("file_id").agg(
            F.sum("n").alias("rows_read"),
            F.sum(F.when(F.col("status").isNull(), F.col("n"))).alias("rows_loaded"),
            F.sum(F.when(F.col("status").isNull(), F.col("amount"))).cast(TOTAL_TYPE).alias("loaded_amount"),
            *[F.sum(F.when(F.col("status") == r, F.col("n"))).alias(r) for r in REJECT_REASONS])
        ok = self.headers.where(F.col("status") == "ok").select("file_id", "received_at", "sender")
        counts = ok.join(per, "file_id", "left")
        zero = F.lit(0).cast("bigint")
        cols = ["rows_read", "rows_loaded", *REJECT_REASONS]
        counts = counts.select("file_id", "received_at", "sender", "loaded_amount",
                               *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in cols])
        return counts.withColumn("rows_rejected", sum((F.col(r) for r in REJECT_REASONS), zero))

    @cached_property
    def file_status(self) -> DataFrame:
        """Per file of the run: 'loaded' or 'failed' with counts (zeros when failed)."""
        zero = F.lit(0).cast("bigint")
        h = self.headers.select("file_id", "received_at", "sender", "status", "missing_fields")
        joined = h.join(self.file_counts.drop("received_at", "sender"), "file_id", "left")
        return joined.select(
            "file_id", "received_at", "sender",
            F.when(F.col("status") == "ok", F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
            F.when(F.col("status") == "ok", F.lit(None).cast("string"))
             .otherwise(F.concat(F.lit("missing fields: "), F.array_join("missing_fields", ", "))).alias("error"),
            *[F.coalesce(F.col(c), zero).alias(c) for c in ("rows_read", "rows_loaded", "rows_rejected")],
            "loaded_amount")

    # ---------------------------------------------------------- per record
    @cached_property
    def rejected_rows(self) -> DataFrame:
        """Every record kept out of the ledger with its first reason and raw text.

        Conflicts are few: stored hashes of their keys, small enough to broadcast, pass over
        nearly all valid records. Their texts are read from the reports again, past hashes of
        their places, so texts are not shuffled either. The joins behind the hashes are exact.
        """
        keys = [SCOPE, "mid", *PAIR]
        conflicts = self.decisions.where("conflict").select(*keys)
        hashes = materialize(conflicts.select(F.xxhash64(*keys).alias("_key")).distinct(), "conflict-keys")
        lost = (self.valid_records.withColumn("_key", F.xxhash64(*keys)).join(hashes, "_key", "left_semi")
                .join(conflicts, keys, "left_semi"))
        place = ["file_id", "record_no"]
        lost = materialize(lost.select(*place), "conflict-records")
        places = materialize(lost.select(F.hash(*place).alias("_place")).distinct(), "conflict-places")
        texts = (self.reports.lines.withColumn("_place", F.hash(*place)).join(places, "_place", "left_semi").join(lost, place, "left_semi")
                 .withColumns({SCOPE: self.scope, "reason": F.lit("batch_conflict")}))
        columns = [SCOPE, *place, "reason", "text"]
        return self.records.where(F.col("reason").isNotNull()).select(*columns).unionByName(texts.select(*columns))

    @cached_property
    def key_seed(self) -> int:
        """The first seed for which no two (scope, mid, ref, date) of valid records have the same :func:`key_hash`."""
        seed = 0
        while not self.decisions.groupBy(key_hash(seed).alias("_key")).count().where("count > 1").isEmpty():
            seed += 1
        return seed

    def loaded_records(self, batches: DataFrame, files: DataFrame, number: F.Column) -> DataFrame:
        """Records that become transactions, with ``number`` as their id, the id of their batch and what ``files`` says of their file.

        ``batches`` numbers the new batches: scope, reference, date and ``new_batch_id``.
        Ids are settled per batch first, so the records meet one small row per batch in one join.
        They are shuffled for it, with one number in place of the batch's long keys.
        """
        key = key_hash(self.key_seed).alias("_key")
        ids = (self.decisions.where("NOT conflict").join(batches, [SCOPE, *PAIR], "left")
               .select(key, F.coalesce("stored_batch_id", "new_batch_id").alias("batch_id")))
        return self.valid_records.select("*", key).join(files, "file_id").withColumn("id", number).join(ids, "_key").drop("_key")


def key_hash(seed: int) -> F.Column:
    """A number for the scope, mid, reference and date of a record."""
    return F.xxhash64(F.lit(seed), SCOPE, "mid", *PAIR)


class NumberedImport:
    """Surrogate ids for a single-scope plan (``SEQUENTIAL`` or ``FOLDER``).

    New merchants are numbered in ext id order, new batches in first-claim
    order and new transactions in record order, each from the stored maximum
    plus one without gaps.
    """

    def __init__(self, plan: ImportPlan):
        if plan.mode == ALONE:
            raise ValueError("surrogate ids are assigned for one import scope at a time")
        self.plan = plan

    @cached_property
    def merchants(self) -> DataFrame:
        """New merchants: id, ext_merchant_id, name."""
        new = self.plan.new_merchants.select("ext_merchant_id", "name")
        return assign_new_ids(new, self.plan.ledger.merchants, ["ext_merchant_id"]).select(
            "id", "ext_merchant_id", "name")

    @cached_property
    def all_merchants(self) -> DataFrame:
        return self.plan.ledger.merchants.select("id", "ext_merchant_id", "name").unionByName(self.merchants)

    @cached_property
    def batches(self) -> DataFrame:
        """New batches: id, batch_id, merchant_id, batch_ref_num, batch_date (plus ext_merchant_id)."""
        new = self.plan.new_batches
        numbered = assign_new_ids(new, self.plan.ledger.batches,
                                  ["first_received_at", "first_file_id", "first_record", "batch_ref_num",
                                   "batch_date"])
        m = self.all_merchants.select(F.col("id").alias("merchant_id"), "ext_merchant_id")
        return numbered.join(m, "ext_merchant_id").select(
            "id", "batch_id", "merchant_id", *PAIR, "ext_merchant_id")

    @cached_property
    def file_offsets(self) -> DataFrame:
        """First transaction id of each file, less its first record's number.

        Ids follow load order (received_at, file_id, record_no): each file gets a block of
        max(record_no) + 1 ids after the blocks of the files before it. Ids are unique and
        increasing; rejected or blank records leave gaps.
        """
        ledger = self.plan.ledger
        last = ledger.last_id if ledger.last_id is not None else max_id(ledger.transactions)
        sizes = self.plan.claims.groupBy("file_id", "received_at").agg((F.max("last_record") + 1).alias("_size"))
        return with_running_offset(sizes, ["received_at", "file_id"], "_size", "_file_offset", start=last + 1)

    @cached_property
    def last_id(self) -> int | None:
        """The largest transaction id that this import can use; None without records."""
        return self.file_offsets.agg(F.max(F.col("_file_offset") + F.col("_size") - 1)).first()[0]

    def transactions(self, import_ids: DataFrame | None = None) -> DataFrame:
        """New transactions with ids; ``import_ids`` maps file_id -> import_id, by default the file_id itself."""
        new = self.batches.select(F.lit("*").alias(SCOPE), *PAIR, F.col("id").alias("new_batch_id"))
        files = self.file_offsets.select("file_id", "_file_offset")
        if import_ids is None:
            files = files.withColumn("import_id", F.col("file_id"))
        else:
            files = files.join(import_ids.select("file_id", "import_id"), "file_id")
        files = materialize(files, "file-numbers")  # once its size is known, the records need no shuffle to meet it
        return self.plan.loaded_records(new, files, F.col("_file_offset") + F.col("record_no")).select(
            "id", "batch_id", "transaction_date", "type", "card_type",
            "card_number", "amount", "import_id", "file_id", "record_no")


def file_import_ids(headers: DataFrame, prefix: str) -> DataFrame:
    """An import id per passing file: ``prefix``, a dot and the file's ordinal in at least 8 digits."""
    ok = headers.where(F.col("status") == "ok").select("file_id", "received_at")
    numbered = with_dense_index(ok, ["received_at", "file_id"], "_k", start=1)
    return numbered.select("file_id", F.format_string(f"{prefix}.%08d", "_k").alias("import_id"))


@pandas_udf(StringType())
def fold_name(names):
    """Trim, collapse inner white space to one space and case-fold (Unicode) a merchant name."""
    return names.map(lambda s: None if s is None else " ".join(s.split()).casefold())


def merchant_name_drift(plan: ImportPlan) -> DataFrame:
    """Incoming (mid, name) pairs whose name differs from the kept name; cosmetic when equal once folded."""
    kept = (plan.ledger.merchants.select(F.col("ext_merchant_id").alias("mid"), F.col("name").alias("kept_name"))
            .unionByName(plan.new_merchants.select(F.col("ext_merchant_id").alias("mid"),
                                                   F.col("name").alias("kept_name"))))
    seen = plan.claims.where(F.col("reason").isNull()).groupBy("mid", "name").agg(F.sum("n").alias("records"))
    drift = seen.join(kept, "mid").where(F.col("name") != F.col("kept_name"))
    return drift.select("mid", "name", "kept_name", "records",
                        (fold_name("name") == fold_name("kept_name")).alias("cosmetic"))


def batch_conflicts(plan: ImportPlan) -> DataFrame:
    """Per (ref, date, mid) that lost records to another owner: owner, lost records, stored owner."""
    lost = (plan.judged_claims.where(F.col("status") == "batch_conflict")
            .groupBy(SCOPE, "mid", *PAIR).agg(F.sum("n").alias("lost_records")))
    return lost.join(plan.owners.select(SCOPE, *PAIR, "owner_mid", "stored"), [SCOPE, *PAIR]).select(
        *PAIR, "mid", "owner_mid", "lost_records", "stored")


def import_counts(plan: ImportPlan) -> DataFrame:
    return plan.file_counts.select("file_id", "rows_read", "rows_loaded", *REJECT_REASONS)


def reject_summary(plan: ImportPlan) -> DataFrame:
    """Per (sender, month of receipt, reason): rejected records and records read in those files."""
    counts = plan.file_counts.withColumn("month", utc_month(F.col("received_at")))
    read = counts.groupBy("sender", "month").agg(F.sum("rows_read").alias("read"))
    per_reason = counts.select("sender", "month", F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("rejects")) for r in REJECT_REASONS])).alias("r"))
    per_reason = (per_reason.select("sender", "month", "r.*").groupBy("sender", "month", "reason")
                  .agg(F.sum("rejects").alias("rejects")).where(F.col("rejects") > 0))
    return per_reason.join(read, ["sender", "month"]).select("sender", "month", "reason",
                                                             F.col("rejects").cast("bigint").alias("rejects"),
                                                             F.col("read").cast("bigint").alias("read"))


def sender_volume(plan: ImportPlan) -> DataFrame:
    """Per (sender, month of receipt): files, failed files, records read/loaded/rejected, loaded amount."""
    s = plan.file_status.withColumn("month", utc_month(F.col("received_at")))
    return s.groupBy("sender", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "failed").alias("failed_files"),
        F.sum("rows_read").cast("bigint").alias("rows_read"),
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"),
        F.sum("loaded_amount").cast(TOTAL_TYPE).alias("loaded_amount"))


__all__ = ["ImportPlan", "NumberedImport", "SEQUENTIAL", "FOLDER", "ALONE", "VALUE_REASONS",
           "file_import_ids", "merchant_name_drift", "batch_conflicts", "import_counts", "reject_summary",
           "sender_volume"]
