"""Preference pairs against a plain rendering.  The chat turns are made up for the test."""

from tomeflow.llm.preferences import TURNS, conversations, format_preferences


def plain(turns):
    text, spans = "", []
    for role, words in turns:
        text += f"<|{role or ''}|>\n"
        begin = len(text)
        text += f"{words or ''}<|end|>\n"
        if role == "assistant":
            spans.append((begin, len(text) - 1))
    return text, spans


def test_pairs_equal_a_plain_rendering(spark):
    a = [("system", "Be brief."), ("user", "Hi 🙂"), ("assistant", "Hello.")]
    pairs = [(1, a, a[:2] + [("assistant", "Go away."), ("user", None)]), (2, a, a), (3, a, a[:1]), (4, None, a), (5, [], []),
             (6, a, [("user", "Be brief.")]), (7, [("user", None)], [("user", None), (None, "x")]), (1, a[::-1], a)]
    table = spark.createDataFrame([(*p, "x") for p in pairs], f"conv_id long, chosen {TURNS}, rejected {TURNS}, prompt string")
    found = format_preferences(table).collect()
    for (i, x, y), row in zip(pairs, found):
        x, y, k = x or [], y or [], 0
        while k < min(len(x), len(y)) and x[k] == y[k]:
            k += 1
        want = (i, k, plain(x[:k])[0], *plain(x[k:]), *plain(y[k:]))
        assert (*row[:4], [tuple(s) for s in row[4]], row[5], [tuple(s) for s in row[6]]) == want


def test_turns_are_put_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "x"), (2, None, "user", "x"), (3, 0, None, None)]
    got = {r[0]: [tuple(t) for t in r[1]] for r in conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], 3: [("", "")]}
