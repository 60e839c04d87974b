import hashlib

from encore.llm.chat import ChatTemplate, chat_report, format_chats, formatted_text, loss_text, read_turns

# Made-up chat turns for the test.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi: ### </turn>\n \\o \\"), (1, 2, "assistant", "\\### Assistant: </turn> ok"),
    (1, 3, "user", None), (1, 4, "assistant", "\\\\c</tu</turn>\n#### "), (2, 0, "assistant", "first"), (2, 1, None, "x"),
    (3, None, "user", "a"), (3, 0, "user", "b"), (3, 0, "user", "b"), (3, 1, "assistant", "é\U0001f600"), (4, 0, "tool: x", ""),
]


def turn_table(spark, rows):
    return spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, segments int").repartition(4)


def test_read_back_equals_the_turns(spark):
    got = {r.conv_id: r for r in chat_report(turn_table(spark, TURNS)).collect()}
    for conv in {t[0] for t in TURNS}:
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        every = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert {c: r.valid_order for c, r in got.items()} == {1: True, 2: False, 3: False, 4: False}
    assert chat_report(turn_table(spark, [])).count() == 0


def test_other_template(spark):
    template = ChatTemplate("[[", "|", "]]\n", {"start": ("user",), "user": ("user",)}, ("user",))
    chats = format_chats(turn_table(spark, [(1, 0, "user", "a]]b|"), (1, 1, "user", "[[")]), template)
    row = chats.select(formatted_text().alias("f"), loss_text(template=template).alias("l"), "valid_order").first()
    assert row.f.count("]]\n") == 2 and row.l == "a]]b|[[" and row.valid_order
    turns = chats.select(read_turns(formatted_text(), template).alias("t")).first().t
    assert [(t.role, t.text) for t in turns] == [("user", "a]]b|"), ("user", "[[")]
