"""Perspectives of invented dialogues."""

from __future__ import annotations

from shoptrail.llm.chat_perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, said string, part int"


def rotated(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return {(r["conv_id"], r["part"], r["assistant"]): r for r in rotate_perspectives(table, **options).collect()}


def trained(row):
    return [row["rendered"][a:b] for a, b in row["mask"]]


def test_every_speaker_is_the_assistant_once(spark):
    rows = [(1, 2, "cem", "third"), (1, 0, "system", "rules"), (1, 1, "ana", "first"), (1, 3, "ana", "last <|end|>")]
    found = rotated(spark, rows)
    assert set(found) == {(1, 0, "ana"), (1, 0, "cem")}
    ana = found[1, 0, "ana"]
    assert ana["rendered"] == ("<|start|>system\nrules<|end|>\n<|start|>assistant\nfirst<|end|>\n"
                               "<|start|>user name=cem\nthird<|end|>\n<|start|>assistant\nlast < |end|><|end|>\n")
    assert trained(ana) == ["first<|end|>", "last < |end|><|end|>"]
    assert trained(found[1, 0, "cem"]) == ["third<|end|>"]


def test_odd_rows(spark):
    rows = [(1, 0, "a", None), (1, 0, "a", None), (1, None, "b", "no turn"), (1, 1, None, "no role"), (None, 0, "c", "é")]
    found = rotated(spark, rows)
    assert set(found) == {(1, 0, "a"), (1, 0, "b"), (1, -1, "a"), (1, -1, "b"), (None, 0, "c")}
    assert found[1, 0, "a"]["rendered"] == "<|start|>assistant\n<|end|>\n<|start|>user name=unknown\nno role<|end|>\n"
    assert rotated(spark, []) == {}


def test_long_dialogues_are_cut_by_turn(spark):
    rows = [(7, t, "ab"[t % 2] if t < 64 else "a", f"t{t} " + "long " * 2000) for t in range(70)]
    found = rotated(spark, rows)
    assert set(found) == {(7, 0, "a"), (7, 0, "b"), (7, 1, "a"), (7, 1, "b")}
    assert [len(found[7, 0, who]["mask"]) for who in "ab"] == [32, 32]
    assert all(part.startswith("t") and part.endswith("<|end|>") for part in trained(found[7, 0, "b"]))


def test_parts_join_to_the_whole_dialogue(spark):
    rows = [(7, t, {0: "system", 70: "system", 1: "cem"}.get(t, "ana"), f"t{t}") for t in range(150)]
    parts, whole = rotated(spark, rows), rotated(spark, rows, part_turns=1000)
    for who in ("ana", "cem"):
        mine = [parts[7, part, who] for part in range(3)]
        assert "".join(r["rendered"][r["own_start"]:] for r in mine) == whole[7, 0, who]["rendered"]
        assert sum((trained(r) for r in mine), []) == trained(whole[7, 0, who])
        rules = [f"<|start|>system\nt{t}<|end|>\n" for t in (0, 70)]
        assert [r["rendered"][:r["own_start"]] for r in mine] == ["", rules[0], "".join(rules)]


def test_crowds_without_dialogue_or_turn_are_spread(spark):
    rows = [(None, None, "abc"[i % 3], f"m{i}") for i in range(300)] + [(None, 1, "system", "rule"), (None, 1, None, "?")]
    rows += [(1, None, "ab"[i % 2], f"m{i}") for i in range(300)] + [(1, t, "a", f"n{t}") for t in (0, 5, 5, 6)]
    rows += [(1, 5, "b", f"o{i}") for i in range(100)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = rotate_perspectives(table, piece_messages=20).collect()
    assert max(len(r["messages"]) for r in found) < 60
    said = lambda rows: [m["content"] for r in sorted(rows, key=lambda r: (r["part"], r["piece"])) for m in r["messages"]]
    assert sorted(said(r for r in found if r["conv_id"] is None)) == sorted(r[3] for r in rows if r[0] is None)
    for who in "ab":
        mine = said(r for r in found if (r["conv_id"], r["assistant"]) == (1, who))
        assert sorted(mine) == sorted({r[3] for r in rows if r[0] == 1})
        assert sorted(mine[:300]) == sorted(f"m{i}" for i in range(300))
        assert (mine[300], mine[-1]) == ("n0", "n6")
