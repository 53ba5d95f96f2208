"""Chat formatting: every turn comes back as it was. All conversations are made up."""

import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.chat import format_conversations, format_turn, parse, read_back

PIECES = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "[ROLE ", "[/ROLE]", "\\", "[",
                                   "<", "]", " ", "\n", "/INST]", "s>", "a", "é"])).map("".join)
SCHEMA = "conv_id long, turn int, role string, text string"


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "a]b"]), PIECES)))
def test_round_trip(turns):
    formatted = [format_turn(*turn) for turn in turns]
    assert parse("".join(f[0] for f in formatted)) == turns


def test_conversations_read_back(spark):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
            (2, 1, "assistant", "b"), (2, 0, None, None), (2, 2, "assistant", None), (3, None, "user", "x"),
            (None, 0, "assistant", "no id"), (4, 0, "user", "w " * 100_000)]
    rows += [(5, i, "assistant", f"t{i}") for i in range(3000)]
    expected = defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] or 0)):
        expected[conv].append((role or "", text or ""))
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in read_back(formatted).collect()}
    assert set(found) == set(expected)
    for conv, turns in expected.items():
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
