"""Chat records of every layout become turns, and formatted chats parse back."""

import json

from larkspur.llm import chat

# Made-up chat records.
NASTY = r"\### </turn> <turn assistant>" + "\n\\</turn>\n<turn user>\n\\\\ \u2028 🙂 <b>"
RECORDS = [
    ({"messages": [{"role": "user", "content": NASTY}, {"role": "assistant", "content": NASTY}]}, "messages",
     [("user", NASTY), ("assistant", NASTY)]),
    ({"conversations": [{"value": "hi", "from": "human"}, {"from": "gpt", "value": None}]}, "conversations",
     [("user", "hi"), ("assistant", "")]),
    ({"response": "b", "prompt": "a"}, "prompt", [("user", "a"), ("assistant", "b")]),
    ({"instruction": "do", "input": "", "output": "done"}, "instruction", [("user", "do"), ("assistant", "done")]),
    ({"instruction": "do", "input": "it", "output": "done"}, "instruction", [("user", "do\n\nit"), ("assistant", "done")]),
    ({"system": "s", "prompt": "a", "response": "b" * 100000}, "system prompt",
     [("system", "s"), ("user", "a"), ("assistant", "b" * 100000)]),
    ({"messages": []}, "messages", []),
    ({"messages": [{"role": None, "content": "x"}, {"role": "a>\\\n<turn b", "content": "y"}]}, "messages",
     [("", "x"), ("a>\\\n<turn b", "y")]),
    ({"question": "?"}, None, None), ([1], None, None), (None, None, None),
]


def test_layouts_and_round_trip(spark):
    rows = [(k, json.dumps(r), "old") for k, (r, _, _) in enumerate(RECORDS)] + [(99, "{broken", "old"), (98, None, "old")]
    chats = chat.to_turns(spark.createDataFrame(rows, "id long, record string, turns string"))
    got = {r.id: r for r in chats.collect()}
    assert len(got) == len(rows) and got[99].layout is None and got[98].fingerprint is None
    formatted = chat.format_chats(chats)
    texts = formatted.withColumn("loss", chat.masked_texts(formatted["formatted"], formatted["loss_mask"]))
    back = {r.id: r for r in chat.parse_chats(texts).collect()}
    for k, (_, layout, turns) in enumerate(RECORDS):
        assert got[k].layout == layout
        assert (got[k].turns is None) == (turns is None)
        assert [tuple(t) for t in got[k].turns or []] == [tuple(t) for t in back[k].turns] == (turns or [])
        assert back[k].loss == [text for role, text in turns or [] if role == "assistant"]


def test_empty_table(spark):
    assert chat.format_chats(chat.to_turns(spark.createDataFrame([], "record string"))).collect() == []
