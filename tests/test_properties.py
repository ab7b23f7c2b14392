"""Generated inputs checked against brute-force Python statements of the same rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions import parse_money, parse_time
from strata.operators import assign_surrogate_keys, rows_with_unseen_keys

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

MONEY_RE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
TIME_RE = re.compile(
    r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(\.\d{1,6})?)?)?)?)?"
)
WHITE = " \t\n\r\f\v"


def money_rule(text):
    if text is None:
        return None
    t = text.strip(WHITE)
    if not MONEY_RE.fullmatch(t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("100000000") else None


def time_rule(text):
    if text is None:
        return None
    m = TIME_RE.fullmatch(text.strip(WHITE))
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(
            int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0), int(s or 0),
            int((frac or ".0")[1:].ljust(6, "0")),
        )
    except ValueError:
        return None


money_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.eE+-, $n/a", max_size=14),
    st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False).map(str),
    st.tuples(st.sampled_from(["", " ", "\t"]), st.integers(-10**8, 10**8), st.sampled_from(["", ".005", ".5", "e2", "e-3"]))
    .map(lambda t: f"{t[0]}{t[1]}{t[2]}{t[0]}"),
)

time_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-: T./", max_size=22),
    st.tuples(
        st.integers(0, 9999), st.integers(0, 14), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", ".5", ".123456", ".1234567"]),
        st.sampled_from([" ", "T", "  "]),
    ).map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:d}{t[7]}{t[3]}:{t[4]:02d}:{t[5]:02d}{t[6]}"),
)


@SETTINGS
@given(st.lists(money_text, min_size=1, max_size=40))
def test_money_rule_matches_brute_force(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money("t")).collect()]
    assert got == [money_rule(t) for t in texts]


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=40))
def test_time_rule_matches_brute_force(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time("t")).collect()]
    assert got == [time_rule(t) for t in texts]


key_part = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "", "a "]))
key_rows = st.lists(st.tuples(key_part, st.one_of(st.none(), st.integers(0, 3))), max_size=25)


@SETTINGS
@given(key_rows, key_rows)
def test_unseen_keys_match_not_exists(spark, batch, target):
    b = spark.createDataFrame(batch, "k string, n int")
    t = spark.createDataFrame(target, "k string, n int")
    got = sorted((tuple(r) for r in rows_with_unseen_keys(b, t, ["k", "n"]).collect()), key=repr)
    expected = [
        r for r in batch
        if not any(r[0] is not None and r[1] is not None and r == x for x in target)
    ]
    assert got == sorted(expected, key=repr)


@SETTINGS
@given(st.lists(st.text(alphabet="abcxyz019", min_size=1, max_size=6), unique=True, max_size=60),
       st.integers(1, 9), st.integers(0, 1000))
def test_surrogate_keys_dense_and_split_independent(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    one = {r["k"]: r["sk"] for r in assign_surrogate_keys(df, "sk", ["k"], start).collect()}
    other = {r["k"]: r["sk"] for r in assign_surrogate_keys(df.repartition(parts), "sk", ["k"], start).collect()}
    assert one == other
    assert sorted(one.values()) == list(range(start + 1, start + 1 + len(keys)))
