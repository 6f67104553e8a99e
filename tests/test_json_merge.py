"""A merge named by a JSON spec over catalog tables made up for the test."""

import json
import uuid

import pytest

from versionary.operators.merge import MergeError
from versionary.plans.runs import merge_by_json
from versionary.sources.tables import Workspace
from versionary.spec import SpecError


def _spec(database, **changes):
    return json.dumps({"sourceDatabase": database, "sourceTable": "boats", "targetDatabase": database, "targetTable": "boat_dim",
                       "outputTable": "boat_dim_next", "keys": [{"hull": "hull"}],
                       "fields": [{"sourceField": "port", "targetField": "harbour", "type": "2"}]} | changes)


def test_merges_any_tables_into_the_parts_asked_for(spark):
    ws = Workspace(spark, f"boats_{uuid.uuid4().hex[:8]}")
    ws.create(spark.createDataFrame([("a", "Oban", 1), ("a", "Oban", 2), ("b", "Cobh", 3)], "hull string, port string, n int"), "boats")
    ws.create(spark.sql("SELECT 4L AS key, 'a' AS hull, 'Hull' AS harbour, timestamp_ntz'2020-01-01' AS begin_date, "
                        "CAST(NULL AS timestamp_ntz) AS end_date, 1 AS version, 'Y' AS most_recent"), "boat_dim")
    with pytest.raises(ValueError):
        merge_by_json(spark, _spec(ws.database), "13/45/2021")
    with pytest.raises(SpecError):
        merge_by_json(spark, _spec(ws.database, keys=[]), "2/1/2021")
    out = merge_by_json(spark, _spec(ws.database), "2/1/2021", partitions=2)
    assert sorted((r["key"], r["hull"], r["harbour"], r["version"], r["most_recent"]) for r in out.collect()) == [
        (4, "a", "Hull", 1, "N"), (5, "a", "Oban", 2, "Y"), (6, "b", "Cobh", 1, "Y")]
    with pytest.raises(SpecError, match="exists"):
        merge_by_json(spark, _spec(ws.database), "2/1/2021")


def test_conflicting_source_rows_write_nothing(spark):
    ws = Workspace(spark, f"boats_{uuid.uuid4().hex[:8]}")
    ws.create(spark.createDataFrame([("a", "Oban"), ("a", "Cobh")], "hull string, port string"), "boats")
    ws.create(spark.sql("SELECT 4L AS key, 'a' AS hull, 'Hull' AS harbour, timestamp_ntz'2020-01-01' AS begin_date, "
                        "CAST(NULL AS timestamp_ntz) AS end_date, 1 AS version, 'Y' AS most_recent"), "boat_dim")
    with pytest.raises(MergeError):
        merge_by_json(spark, _spec(ws.database), "2/1/2021")
    assert not ws.exists("boat_dim_next")
