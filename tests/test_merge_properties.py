"""Random small dimensions and snapshots: the Spark merge against a plain-Python statement of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import bag
from versionary.operators.merge import merge
from versionary.spec import DimensionSpec

SPEC = DimensionSpec.simple(["k1", "k2"], type2=["a"], type1=["b"], untracked=["u"])
DIM = ("key bigint, k1 string, k2 string, a string, b int, u string, begin_date timestamp_ntz, "
       "end_date timestamp_ntz, version int, most_recent string")
SRC = "k1 string, k2 string, a string, b int, u string"
T = dt.datetime(2021, 1, 1)
EARLY, MID = dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1)

MEMBERS = [(k1, k2) for k1 in ["x", "y", None] for k2 in ["1", None]]
values = st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from([1, 2, None]), st.sampled_from(["u", None]))
# per member: no rows, an open row, history plus an open row, or history only
shapes = st.sampled_from(["none", "open", "history+open", "history"])


@st.composite
def cases(draw):
    dim, key = [], 10
    for m in MEMBERS:
        shape = draw(shapes)
        if shape in ("history", "history+open"):
            a, b, u = draw(values)
            dim.append((key, *m, a, b, u, EARLY, MID, 1, "N"))
            key += draw(st.integers(1, 3))
        if shape in ("open", "history+open"):
            a, b, u = draw(values)
            version = 2 if shape == "history+open" else 1
            flag = draw(st.sampled_from(["Y", "Y", "N"]))  # a few open rows carry a wrong flag
            dim.append((key, *m, a, b, u, MID, None, version, flag))
            key += draw(st.integers(1, 3))
    src = [(*m, *draw(values)) for m in MEMBERS if draw(st.booleans())]
    return dim, src


def _null_first(v):
    return (v is not None, v if v is not None else "")


def model(dim, src):
    """The merge rules, row by row."""
    opened = {(r[1], r[2]): r for r in dim if r[7] is None}
    out = [r for r in dim if r[7] is not None]
    top = max((r[0] for r in dim), default=0)
    incoming = {(s[0], s[1]): s for s in src}
    new = []
    for member, o in opened.items():
        s = incoming.get(member)
        if s is None or (o[3] == s[2] and o[4] == s[3]):
            out.append(o)
        elif o[3] != s[2]:
            out.append((*o[:7], T, o[8], "N"))
            new.append((member, s, o[8] + 1))
        else:
            out.append((o[0], *member, s[2], s[3], s[4], *o[6:]))
    new += [(m, s, 1) for m, s in incoming.items() if m not in opened]
    new.sort(key=lambda n: (_null_first(n[0][0]), _null_first(n[0][1])))
    for i, (member, s, version) in enumerate(new):
        out.append((top + i + 1, *member, s[2], s[3], s[4], T, None, version, "Y"))
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases())
def test_merge_matches_the_rules(spark, case):
    dim, src = case
    got = merge(spark.createDataFrame(dim, DIM), spark.createDataFrame(src, SRC), SPEC, "2021-01-01")
    assert bag(got.collect()) == bag(model(dim, src))
