"""Property test: the campaign-line loader agrees with a line-by-line Python implementation."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewire.plans import campaign

INT_POSITIONS = (0, 11, 12, 13, 14)


def split_java(line):
    """Java's String.split(";"): trailing empty tokens dropped, a line without ';' kept whole."""
    if ";" not in line:
        return [line]
    parts = line.split(";")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse(line):
    """Accepted 17 values, or the reject reason, or None for a header line."""
    if line.startswith('"age"'):
        return None
    tok = split_java(line)
    if len(tok) < 17:
        return "short_line"
    for i in INT_POSITIONS:
        if not re.fullmatch(r"[+-]?[0-9]+", tok[i]) or not -2**31 <= int(tok[i]) < 2**31:
            return "bad_integer"
    out = []
    for i in range(17):
        t = tok[i]
        if i in INT_POSITIONS:
            out.append(int(t))
        else:
            out.append(t[1:-1] if t.startswith('"') and len(t) >= 2 else ("" if t.startswith('"') else t))
    return tuple(out)


ints = st.one_of(st.integers(min_value=-2**31, max_value=2**31 - 1).map(str),
                 st.integers(min_value=2**31, max_value=2**40).map(str),
                 st.sampled_from(['"41"', "4a", "", "+7", "-0", " 5"]))
texts = st.one_of(st.text(alphabet='ab "é\t', max_size=5), st.text(alphabet="xy", max_size=3).map(lambda s: f'"{s}"'))


@st.composite
def lines(draw):
    kind = draw(st.sampled_from(["good", "good", "short", "long", "header", "trailing", "empty"]))
    tokens = [draw(ints) if i in INT_POSITIONS else draw(texts) for i in range(17)]
    if kind == "short":
        tokens = tokens[:draw(st.integers(min_value=0, max_value=16))]
    elif kind == "long":
        tokens += [draw(texts)]
    elif kind == "header":
        return '"age";"job";' + ";".join(tokens[2:])
    elif kind == "empty":
        return ""
    line = ";".join(tokens)
    if kind == "trailing":
        line += ";" * draw(st.integers(min_value=1, max_value=3))
    return line


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=40, max_size=40))
def test_loader_matches_line_rules(spark, batch):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(batch)], "file_name string, line_no bigint, value string")
    accepted = {r.line_no: tuple(r)[2:] for r in campaign.delimited_ingest_frame(df).collect()}
    rejected = {r.line_no: r.reason for r in campaign.delimited_rejects_frame(df).collect()}
    for i, line in enumerate(batch):
        want = parse(line)
        if want is None:
            assert i not in accepted and i not in rejected, line
        elif isinstance(want, str):
            assert rejected.get(i) == want and i not in accepted, line
        else:
            assert accepted.get(i) == want and i not in rejected, line
