"""The chats are made up for these tests."""

from cauce.llm import conversations


def turns(spark, chats):
    rows = [(c, k, role, text, "x") for c, said in chats for k, (role, text) in enumerate(said)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")


A = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", None)]


def test_keeps_only_what_no_longer_chat_continues(spark):
    chats = [(1, A[:1]), (2, A[:3]), (3, A), (4, A), (5, A[:2] + [("user", "other")]), (6, [("user", "")]),
             (7, [("user", None)]), (None, A[:2])]
    table = turns(spark, chats)
    got = {r.conv_id: r.n_turns for r in conversations.maximal_conversations(table.unionAll(table)).collect()}
    whole = {c: tuple(said) for c, said in chats if c}
    want = {c: len(s) for c, s in whole.items()
            if not any((o[:len(s)] == s and len(o) > len(s)) or (o == s and d < c) for d, o in whole.items() if d != c)}
    assert got == want == {3: 4, 5: 3, 6: 1, 7: 1}


def test_renders_turns_in_order(spark):
    [row] = conversations.render_chats(turns(spark, [(1, A[:1]), (2, [("user", "hi"), (None, None)])])).collect()
    assert (row.conv_id, row.chat) == (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\n<|im_end|>\n")


def test_empty_table(spark):
    assert conversations.render_chats(turns(spark, []).limit(0)).collect() == []
