"""Change events are distinct, and only audits that repeat are shuffled for it."""

from __future__ import annotations
from deskcrm.plans import desk


def test_events_of_copies_and_of_one_list_count_once(spark, capsys):
    # Made-up audits: copies, one id with two contents, equal events in one list, ids missing, a long list.
    one, two, empty = (7, "Change", "status", "new", None), (8, "Comment", None, "text", None), (7, "Change", "status", "new", "")
    rows = [(1, [one, two]), (1, [one, two]), (1, [one, empty]), (2, [one, one, empty]), (3, []), (4, None),
            (None, [two]), (None, [two, two]), (5, [(i % 300, "Change", "tags", "x", None) for i in range(900)])]
    audits = spark.createDataFrame(rows, "id long, events array<struct<id long, type string, field_name string, value string, previous_value string>>")
    found = desk.change_event(audits)
    wanted = {(i, *(e[0], *e[2:])) for i, events in rows for e in events or []}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(wanted) and set(got) == wanted
    found.explain()
    alone = capsys.readouterr().out.partition("Union")[2].partition("HashAggregate")[0]
    assert "Generate inline" in alone and "hashpartitioning" not in alone
