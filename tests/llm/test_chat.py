"""Transcripts read back as the turns that went in. All conversations here are made up for the test."""

import pytest

from bizlens.llm import chat
from bizlens.llm.queries import format_turns
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
TEXTS = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\/INST] \\", "", " ", None, "ends in [/INST", "<", "[", "\n[ROLE x] y [/ROLE]", "[ROLEs] <s>",
         "a\\</s>", "<s></s></s>", "日本 \x00 🙂", "long " * 30_000]
ROLES = ["user", "assistant", "system", None, "a b] [/ROLE]\n", "日本"]


def test_transcripts_read_back_as_their_turns(spark):
    rows = [(c, t, ROLES[(c + t) % len(ROLES)], text, "x") for c in range(6) for t, text in enumerate(TEXTS)]
    rows += [(9, 0, "user", "twice", "x")] * 2 + [(9, None, "assistant", "no number", "x"), (None, 1, "user", "no id", "x")]
    found = chat.transcripts(spark.createDataFrame(rows, SCHEMA))
    found = found.withColumn("whole", chat.transcript(F.col("segments"))).withColumn("said", chat.learned_text(F.col("segments"))) \
        .withColumn("turns", chat.turns_of(F.col("whole"))).collect()
    assert {r.conv_id for r in found} == {row[0] for row in rows}
    for r in found:
        own = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == r.conv_id)
        assert [tuple(t) for t in r.turns] == [turn[2:] for turn in own]
        assert r.said == "".join(text for *_, role, text in own if role == "assistant")


def test_only_conflicting_texts_are_escaped(spark):
    rows = [(1, 0, "user", "a <b> [c]", ""), (1, 1, "assistant", "fine", ""), (2, 0, "user", "</s>", "")]
    found = {r.conv_id: r.whole for r in chat.transcripts(spark.createDataFrame(rows, SCHEMA))
             .select("conv_id", chat.transcript(F.col("segments")).alias("whole")).collect()}
    assert found == {1: "[INST] a <b> [c] [/INST] fine</s>", 2: "[INST] <\\/s> [/INST]"}


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "hi", "")]])
def test_conversations_without_an_answer_have_nothing_to_learn(spark, rows):
    assert [(r.n_turns, r.loss_chars) for r in format_turns(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, 0)] * len(rows)
