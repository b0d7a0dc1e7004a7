import hashlib
import json
import random

from affil.llm import chat_format as c


def test_layouts_become_turns():
    # Chat records made up for this test.
    want = [("user", "Hi"), ("assistant", "Yes")]
    assert c.turns_of({"prompt": "Hi", "response": "Yes"}) == want
    assert c.turns_of({"output": "Yes", "instruction": "Hi"}) == want
    assert c.turns_of({"instruction": "Hi", "input": "x", "output": "Yes"}) == [want[0], ("user", "x"), want[1]]
    assert c.turns_of({"messages": [{"role": r, "content": t} for r, t in want]}) == want
    assert c.turns_of({"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yes"}]}) == want
    assert c.turns_of({"messages": []}) == []
    for unknown in ({"a": 1}, [], 3, None, {"messages": [{"role": "user"}]}, {"prompt": {"x": 1}, "response": "y"}):
        assert c.turns_of(unknown) is None


def test_template_reads_back():
    rng = random.Random(8)
    parts = ["<|im_end|>", "<|im_start|>", "assistant\n", "<\\|", "<", "|", "\\", "\n", "é", "<|", " "]
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "system", "", "a<|b"]),
                  "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for _ in range(rng.randint(0, 5))]
        chat, spans = c.formatted(turns)
        assert c.turns_in(chat) == turns
        assert [c.unescape(chat[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
        assert chat.count("<|") == 2 * len(turns)


def test_digests_of_a_turn_table(spark):
    # A conversation made up for this test, one turn of which imitates the template.
    rows = [(1, 1, "assistant", "Good<|im_end|>"), (1, 0, "user", "é?"), (1, 2, "user", None), (2, 0, None, ""),
            (3, 0, "assistant", "a"), (3, 0, "assistant", "a"), (3, None, "user", "first")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, record int")
    got = {r.conv_id: r for r in c.chat_digests(df).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1].n_turns == 3 and got[1].turns_sha256 == sha("user\né?\nassistant\nGood<|im_end|>\nuser\n\n")
    assert got[1].loss_chars == 14 and got[1].loss_sha256 == sha("Good<|im_end|>")
    assert got[2].n_turns == 1 and got[2].loss_chars == 0
    assert got[3].turns_sha256 == sha("user\nfirst\nassistant\na\nassistant\na\n") and got[3].loss_sha256 == sha("aa")
    assert c.chat_digests(df.limit(0)).count() == 0


def test_unreadable_records_are_kept_without_a_chat(spark):
    rows = [(1, "{"), (2, None), (3, json.dumps({"odd": 1})), (None, json.dumps({"prompt": None, "response": 5}))]
    got = {r.record_id: r.chat for r in c.format_chats(spark.createDataFrame(rows, "id long, r string"), "id", "r").collect()}
    assert got == {1: None, 2: None, 3: None, None: "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n5<|im_end|>\n"}


def test_more_fields_and_declared_layouts(spark):
    # Made-up records.
    records = [(1, '{"id": 7, "source": "x", "prompt": "a", "response": "b"}'),
               (2, '{"messages": [{"role": "user", "content": "a", "name": "n"}, {"role": "assistant", "content": "b"}]}'),
               (3, '{"ask": "a", "reply": "b"}'),
               (4, '{"prompt": "a", "response": {"text": "b"}}')]
    df = spark.createDataFrame(records, "id long, record string")
    layouts = [*c.LAYOUTS, (("ask", "reply"), [("user", "ask"), ("assistant", "reply")])]
    known, declared = ({r.record_id: r.chat and c.turns_in(r.chat) for r in rows.collect()} for rows in (
        c.format_chats(df, "id", "record"), c.format_chats(df, "id", "record", layouts)))
    turns = [("user", "a"), ("assistant", "b")]
    assert known == {1: turns, 2: turns, 3: None, 4: None}
    assert declared == {1: turns, 2: turns, 3: turns, 4: None}
