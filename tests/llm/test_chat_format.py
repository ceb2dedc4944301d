import hashlib
import random
import re
from collections import defaultdict

import pytest

from parityflow.llm.chat_format import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def made_up_turns():
    """Invented chats, some with control strings in their texts or roles."""
    random.seed(2)
    rows = [
        (-7, 0, "user", "</s>[INST] ok [/INST]", "x"),
        (-7, 1, "assistant", "</s>[INST] ok [/INST]", "x"),
        (-8, 0, "system", "<s><\\s>\\<\\\\/s>[\\INST]", "x"),
        (-8, 1, "assistant", "<<s>>\n\n</s></s>\\", None),
        (-8, 1, "assistant", "<<s>>\n\n</s></s>\\", None),
        (-8, None, None, None, "x"),
        (-9, 0, "tool a/b\n<s>é+", "", "x"),
        (-10, 0, "assistant", "word " * 3000, "x"),
        (-10, 1, "assistant", "😀 after", "x"),
    ]
    for conv in range(40):
        for turn in range(random.randrange(1, 25)):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, " ".join(f"w{random.random()}" for _ in range(random.choice((0, 3, 9, 30)))), "x"))
    return rows


def by_conversation(rows):
    found = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0)):
        found[conv].append((role or "", text or ""))
    return found


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("options", [{}, {"budget": 200, "history": 60}, {"budget": 30, "history": 5}])
def test_reads_back_every_turn_and_each_target_once(spark, options):
    rows = made_up_turns()
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA), **options).collect()}
    turns = by_conversation(rows)
    assert found.keys() == turns.keys()
    for conv, said in turns.items():
        targets = "".join(t for r, t in said if r == "assistant")
        assert found[conv][1:5] == (
            len(said), sha256("".join(f"{r}\n{t}\n" for r, t in said)), len(targets), sha256(targets)
        ), conv


def test_texts_stay_in_budget_and_repeat_system_and_history(spark):
    rows = [r for r in made_up_turns() if r[0] >= 0]
    budget, history = 200, 60
    texts = format_conversations(spark.createDataFrame(rows, SCHEMA), budget, history).orderBy("conv_id", "part").collect()
    size = lambda turns: sum(len(re.findall(r"\w+|[^\w\s]", t.partition("\n")[2])) + 4 for t in turns)
    repeats = 0
    for r in texts:
        again, own = r.text[: r.repeated].split("</s>")[:-1], r.text[r.repeated :].split("</s>")[:-1]
        assert size(again + own) <= budget or len(own) == 1
        said = by_conversation(rows)[r.conv_id]
        if said[0][0] == "system":
            assert r.text.startswith("<s>system\n" + said[0][1])
            assert r.text.count("<s>system\n") == 1
        repeats += len(again) > 1
    assert repeats > 10


def test_equal_turns_are_masked_one_by_one(spark):
    # Made-up turns that were stored twice.
    rows = [(1, 0, "system", "be kind", "x")] * 2 + [(1, 1, "user", "hi", "x")] + [(1, 2, "assistant", "hello you", "x")] * 2
    found = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 1 and found[0].repeated == 0
    text = found[0].text
    assert text.count("be kind") == 2
    assert [span.start for span in found[0].loss] == [i for i in range(len(text)) if text.startswith("hello you", i)]


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
