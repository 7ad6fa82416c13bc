"""Erase people from the raw desk data: their user records, and the texts they wrote or received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from deskcrm.jobs.tables import TableStore
from deskcrm.operators.joins import broadcast_if_small, written
from deskcrm.sources.raw import RawTables


def _marked(df: DataFrame, ids: DataFrame, column: str, mark: str) -> DataFrame:
    """``df`` with ``mark``, whether ``column`` is among the distinct ``ids`` (id)."""
    known = broadcast_if_small(ids.select(F.col("id").alias(column), F.lit(True).alias(mark)))
    return df.join(known, column, "left").withColumn(mark, F.coalesce(mark, F.lit(False)))


def _has_text(*texts: Column | str) -> Column:
    return F.coalesce(*texts).isNotNull()


def erase_people(source: RawTables | TableStore, people: DataFrame, target: TableStore) -> DataFrame:
    """Write copies of users, tickets, ticket_audits and satisfaction_ratings without the people ``people`` (id).

    All versions of their user records are left out. Subject and description of the tickets that they
    requested in any version become NULL, and so do comments of ratings and texts of comments and
    notifications that are theirs or belong to such a ticket. All else stays, repeated rows included.
    The source isn't touched, and a run on the copies changes nothing more. Returns, per table, the
    ``rows`` of the copy, and how many rows were ``removed`` or had a text ``blanked``.
    """
    # Written, so that the planner knows how few they are and large tables needn't be shuffled to find them.
    ids = written(people.select("id").dropna().distinct(), "people")
    tickets = written(source.read("tickets").join(
        broadcast_if_small(ids.withColumnRenamed("id", "requester_id")), "requester_id", "left_semi").select("id").distinct(), "their-tickets")
    hidden = {}  # by table: its rows with _gone and _blank, and the columns that a blank row gets

    users = _marked(source.read("users"), ids, "id", "_gone").withColumn("_blank", F.lit(False))
    hidden["users"] = users, {}
    rows = _marked(source.read("tickets"), tickets, "id", "_theirs")
    hidden["tickets"] = (rows.withColumn("_blank", F.col("_theirs") & _has_text("subject", "description")),
                         {"subject": F.lit(None), "description": F.lit(None)})
    rows = _marked(_marked(source.read("ticket_audits"), tickets, "ticket_id", "_theirs"), ids, "author_id", "_wrote")
    said = F.exists("events", lambda e: e["field_name"].isNull() & _has_text(e["value"], e["previous_value"]))
    silent = F.transform("events", lambda e: F.when(e["field_name"].isNotNull(), e).otherwise(
        e.withField("value", F.lit(None).cast("string")).withField("previous_value", F.lit(None).cast("string"))))
    hidden["ticket_audits"] = (rows.withColumn("_blank", (F.col("_theirs") | F.col("_wrote")) & F.coalesce(said, F.lit(False))), {"events": silent})
    rows = _marked(_marked(source.read("satisfaction_ratings"), tickets, "ticket_id", "_theirs"), ids, "requester_id", "_wrote")
    hidden["satisfaction_ratings"] = (rows.withColumn("_blank", (F.col("_theirs") | F.col("_wrote")) & _has_text("comment")),
                                      {"comment": F.lit(None)})

    report = []
    for table, (marked, blank) in hidden.items():
        columns = source.read(table).schema
        gone = F.col("_gone") if table == "users" else F.lit(False)
        seen = Observation(f"erased_{table}")
        counted = marked.observe(seen, F.count_if(gone).alias("removed"), F.count_if("_blank").alias("blanked"))
        copy = counted.filter(~gone).select(*[
            F.when(F.col("_blank"), blank[c.name].cast(c.dataType)).otherwise(F.col(c.name)).alias(c.name)
            if c.name in blank else F.col(c.name) for c in columns])
        copied = target.overwrite(table, copy)
        report.append((table, copied, int(seen.get["removed"]), int(seen.get["blanked"])))
    return people.sparkSession.createDataFrame(report, "table string, rows bigint, removed bigint, blanked bigint")
