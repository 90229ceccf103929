"""All dialogues here are made up."""

import random

from catalogframes.llm.chat import rotate_perspectives

COLUMNS = "conv_id long, turn long, role string, text string"


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|assistant|> all"), (1, 2, "Bob", "Hello"), (1, 3, "Cyd", None),
             (1, 4, "Ann", "Bye"), (1, 4, "Ann", "Bye"), (1, 5, None, "Who?")]
    found = {r.speaker: r for r in rotate_perspectives(spark.createDataFrame(turns, COLUMNS)).collect()}
    assert set(found) == {"Ann", "Bob", "Cyd"} and found["Ann"].n_turns == 6
    assert found["Bob"].text == (
        "<|system|>\nBe kind.<|end|>\n<|user name=Ann|>\nHi < |assistant|> all<|end|>\n<|assistant|>\nHello<|end|>\n"
        "<|user name=Cyd|>\n<|end|>\n<|user name=Ann|>\nBye<|end|>\n<|user|>\nWho?<|end|>\n")


def plain_views(turns, narrators=("system",)):
    """Each dialogue written turn by turn for each of its speakers."""
    views = {}
    for conv in {t[0] for t in turns}:
        own = sorted({t for t in turns if t[0] == conv}, key=lambda t: (t[1] is not None, t[1] or 0, t[2] is not None, t[2] or "", t[3] or ""))
        for speaker in {t[2] for t in own} - {None, *narrators}:
            text, said = "", []
            for _, _, role, words in own:
                text += ("<|assistant|>\n" if role == speaker else "<|user|>\n" if role is None else f"<|{role}|>\n" if role in narrators
                         else f"<|user name={role}|>\n")
                start = len(text)
                text += (words or "") + "<|end|>\n"
                if role == speaker:
                    said.append((start, len(text)))
            views[conv, speaker] = text, said
    return views


def test_whole_dialogues_match_plain_rendering(spark):
    rng = random.Random(2)
    names = ["Ann", "Bob", "Çelik", "system", None]
    turns = [(2, i, rng.choice(names), f"turn {i} " + "é" * rng.randint(0, 30)) for i in range(2000)] + [(2, 3000, "silent until now", "x")]
    turns += [(3, 7, rng.choice(names), f"{i} at once") for i in range(1500)]
    turns += [(i, rng.choice([None, 1, 2, 3]), rng.choice(names), rng.choice(["a", "b", None])) for i in range(4, 30) for _ in range(6)]
    turns += [(None, None, "Ann", "x"), (None, 1, "Bob", "y"), (40, 0, "system", "alone"), (41, 0, None, "y")]
    table = spark.createDataFrame([t + ("extra", 1) for t in turns], COLUMNS + ", head string, part int").repartition(5)
    expected = plain_views(turns)
    found = rotate_perspectives(table).collect()
    assert len(found) == len(expected) and {r.part for r in found} == {0}
    assert {(r.conv_id, r.speaker): (r.text, [tuple(m) for m in r["mask"]]) for r in found} == expected

    joined = {}
    parts = rotate_perspectives(table, part_chars=5000).collect()
    for r in sorted(parts, key=lambda r: r.part):
        text, said = joined.get((r.conv_id, r.speaker), ("", []))
        joined[r.conv_id, r.speaker] = text + r.text, said + [(a + len(text), b + len(text)) for a, b in r["mask"]]
    assert joined == expected and len(parts) > len(found)


def test_no_dialogues(spark):
    assert rotate_perspectives(spark.createDataFrame([], COLUMNS)).count() == 0
