"""Parties (sellers and servicers), loan ids and HARP links.

Party names are compared byte for byte: case and spaces matter. The
registry of party ids only grows; existing ids never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.columns import FANNIE, FREDDIE
from loanscope.operators.conform import distinct_fannie_acquisition, is_harp_file
from loanscope.operators.history import LOAN, original_servicer
from loanscope.session import bounded_broadcast, shared_dir


def _name(c: str) -> F.Column:
    """A party name as published; NULL and empty text are not names."""
    v = F.col(c)
    return F.when(v != "", v)


def candidate_party_names(fannie_perf: DataFrame, fannie_acq: DataFrame,
                          freddie_orig: DataFrame) -> DataFrame:
    """Distinct party names of the raw tables (one ``name`` column).

    Each source is reduced to its distinct names before the union, so a
    servicer that holds a large share of the monthly rows costs one row per
    task, not one per monthly row.
    """
    parts = [fannie_perf.select(_name("servicer_name").alias("name")),
             fannie_acq.select(_name("seller_name").alias("name")),
             freddie_orig.select(_name("seller_name").alias("name")),
             freddie_orig.select(_name("servicer_name").alias("name"))]
    names = None
    for p in parts:
        d = p.where(F.col("name").isNotNull()).distinct()
        names = d if names is None else names.unionByName(d)
    return names.distinct()


def consecutive_ids(df: DataFrame, order_col: str, first_id: int) -> DataFrame:
    """Add ``id``: consecutive integers from ``first_id`` in ``order_col`` order.

    Distributed numbering: rows are range-partitioned by ``order_col`` and
    stored (so the partitioning cannot change between the two passes), each
    partition counts its rows, the small table of counts becomes start
    offsets, and rows are numbered within their own partition. No task ever
    holds more than one range partition.
    """
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(order_col)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(order_col)
    numbered = ranged.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn("id", (F.lit(first_id) + F.col("_offset") + F.col("_rn") - 1).cast("int"))
            .drop("_part", "_offset", "_rn"))


def extend_registry(registry: DataFrame, candidates: DataFrame) -> DataFrame:
    """Registry after adding every candidate name it lacks.

    Existing rows keep id and name. New names get consecutive ids after the
    current maximum, in name order, numbered without gathering the new
    names in one task. Running the merge on its own output adds nothing.
    """
    new = candidates.join(registry.select("name"), "name", "left_anti")
    base = registry.agg(F.max("id")).first()[0] or 0
    added = consecutive_ids(new.select("name"), "name", base + 1).select("id", "name")
    return registry.select(F.col("id").cast("int"), "name").unionByName(added)


def resolve_parties(fannie_acq: DataFrame, fannie_perf: DataFrame,
                    freddie_orig: DataFrame, registry: DataFrame) -> DataFrame:
    """Seller and servicer names of every loan with their registry ids.

    Fannie's servicer is the one named in its earliest reported month;
    Freddie's comes from the origination file. NULL names get NULL ids.
    """
    fannie = (distinct_fannie_acquisition(fannie_acq)
              .select(LOAN, _name("seller_name").alias("seller_name"))
              .join(original_servicer(fannie_perf), LOAN, "left")
              .select(F.lit(FANNIE).alias("agency_id"), LOAN, "seller_name", "servicer_name"))
    freddie = freddie_orig.select(F.lit(FREDDIE).alias("agency_id"), LOAN,
                                  _name("seller_name").alias("seller_name"),
                                  _name("servicer_name").alias("servicer_name"))
    return attach_party_ids(fannie.unionByName(freddie), registry)


def attach_party_ids(loans: DataFrame, registry: DataFrame) -> DataFrame:
    """Add seller_id and servicer_id by exact name lookup in the registry."""
    reg = bounded_broadcast(registry.select("id", "name"))
    sellers = reg.select(F.col("name").alias("_sn"), F.col("id").alias("seller_id"))
    servicers = reg.select(F.col("name").alias("_vn"), F.col("id").alias("servicer_id"))
    return (loans.join(sellers, F.col("seller_name") == F.col("_sn"), "left")
            .join(servicers, F.col("servicer_name") == F.col("_vn"), "left")
            .drop("_sn", "_vn"))


def loan_ids(fannie_acq: DataFrame, freddie_orig: DataFrame) -> DataFrame:
    """A stable 64-bit id per loan: a hash of agency and loan number.

    The id depends on nothing but the two values, so it is the same on
    every run and whatever other batches are loaded. Two loans sharing an
    id stop the job (checked by a window over the id, which is unique in
    the normal case and therefore not skewed).
    """
    loans = (distinct_fannie_acquisition(fannie_acq).select(F.lit(FANNIE).alias("agency_id"), LOAN)
             .unionByName(freddie_orig.where(F.col(LOAN).isNotNull())
                          .select(F.lit(FREDDIE).alias("agency_id"), LOAN).distinct()))
    return with_checked_loan_id(loans.where(F.col(LOAN).isNotNull()))


def loan_id_column(agency: int | None = None) -> F.Column:
    """The loan's id, from its loan number and ``agency`` (by default the column agency_id)."""
    return F.xxhash64(F.col("agency_id") if agency is None else F.lit(agency), F.col(LOAN))


def with_checked_loan_id(loans: DataFrame) -> DataFrame:
    """Add ``loan_id`` to distinct (agency_id, loan number) rows, failing on collisions."""
    w = Window.partitionBy("loan_id")
    ids = loans.withColumn("loan_id", loan_id_column())
    clash = F.count(F.lit(1)).over(w) > 1
    return ids.withColumn(
        "loan_id",
        F.when(clash, F.raise_error(F.concat(F.lit("loan id collision at "), F.col(LOAN)))
               .cast("long")).otherwise(F.col("loan_id")))


def link_harp(fannie_acq: DataFrame, freddie_orig: DataFrame, mapping: DataFrame) -> DataFrame:
    """Pre-refinance loan number of every HARP loan and whether it is known.

    Fannie HARP loans look their old number up in the mapping by the new
    number; Freddie HARP loans carry it. ``pre_harp_known`` says whether the
    old number is a loan of the same agency's origination table.
    """
    fannie_loans = distinct_fannie_acquisition(fannie_acq)
    old_by_new = (mapping.groupBy(F.col("post_harp_loan_sequence_number").alias(LOAN))
                  .agg(F.min("pre_harp_loan_sequence_number").alias("pre_harp_loan_sequence_number")))
    fannie = (fannie_loans.where(is_harp_file("source_file")).select(LOAN)
              .join(old_by_new, LOAN, "left")
              .select(F.lit(FANNIE).alias("agency_id"), LOAN, "pre_harp_loan_sequence_number"))
    freddie = (freddie_orig.where(is_harp_file("source_file"))
               .select(F.lit(FREDDIE).alias("agency_id"), LOAN, "pre_harp_loan_sequence_number")
               .distinct())
    harp = fannie.unionByName(freddie)
    known = (fannie_loans.select(F.lit(FANNIE).alias("_a"), F.col(LOAN).alias("_old"))
             .unionByName(freddie_orig.select(F.lit(FREDDIE).alias("_a"), F.col(LOAN).alias("_old"))
                          .distinct())
             .withColumn("_known", F.lit(True)))
    cond = (F.col("agency_id") == F.col("_a")) & (F.col("pre_harp_loan_sequence_number") == F.col("_old"))
    return (harp.join(known, cond, "left")
            .select("agency_id", LOAN, "pre_harp_loan_sequence_number",
                    F.coalesce("_known", F.lit(False)).alias("pre_harp_known")))
