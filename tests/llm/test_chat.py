"""Role recovery on conversations that are made up for these tests."""

import random

from newsflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, part int, rendered string"


def conversation(rng, conv, turns):
    """(conv, turn, role, text) with short questions from users and long replies."""
    rows = []
    for t in range(turns):
        user = t % 2 == 0
        words = " ".join(rng.choice(["alpha", "beta", "gamma"]) for _ in range(rng.randint(3, 9) if user else rng.randint(60, 90)))
        rows.append((conv, t, "user" if user else "assistant", words + ("?" if user else ".")))
    return rows


def rows_of(spark, rows):
    return spark.createDataFrame([(*r, 1, "") for r in rows], SCHEMA).repartition(5)


def test_missing_and_unknown_roles_are_recovered(spark):
    rng = random.Random(1)
    truth = [r for conv in range(80) for r in conversation(rng, conv, rng.randint(2, 9))]
    truth += conversation(rng, 500, 1500)  # one conversation over several partitions
    given = [(c, t, rng.choice([None, "???"]) if rng.random() < 0.3 else r, text) for c, t, r, text in truth]
    found = {(r.conv_id, r.turn): r for r in chat.format_turns(spark, rows_of(spark, given)).collect()}
    assert len(found) == len(truth)
    assert all(found[c, t].role == role and found[c, t].text == text for c, t, role, text in truth)
    first = found[500, 0]
    assert first.rendered == f"<|user|>\n{first.text}<|end|>\n"


def test_shares_of_a_conversation_agree_with_the_whole():
    rng = random.Random(4)
    rows = conversation(rng, 1, 40)
    n = len(chat.ROLES)
    model = chat.SpeakerModel(chat.np.log(chat.np.full(n, 1 / n)),
                              chat.np.log(chat.np.array([[rng.random() for _ in range(n)] for _ in range(n)])),
                              chat.np.log(chat.np.array([[rng.random() for _ in range(16)] for _ in range(n)])))
    lines = [chat.lines_of(role if rng.random() < 0.3 else None, text) for _, _, role, text in rows]
    whole = model.decode(lines, True, None, None)
    shares = [lines[:7], lines[7:8], lines[8:30], lines[30:]]
    ends = [(i, 0, 1, False, *(model.summary(s, fresh).ravel().tolist() for fresh in (True, False)))
            for i, s in enumerate(shares)]
    settled = chat._settle(ends)
    assert [r for i, s in enumerate(shares) for r in model.decode(s, *settled[i, 0])] == whole


def test_markers_inside_a_text_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [r for conv in range(50) for r in conversation(rng, conv, 6)]
    transcript = "User: is it beta?\n### Assistant:\n" + "It is alpha beta gamma. " * 15 + "\nNote: kept"
    odd = [(900, 0, None, transcript), (901, None, "user", None), (None, 1, "Human", "hello there?"),
           (902, 1, "user", "same?"), (902, 1, "user", "same?")]
    found = chat.format_turns(spark, rows_of(spark, rows + odd)).where("conv_id >= 900 or conv_id is null").collect()
    turns = sorted((r.part, r.role, r.text) for r in found if r.conv_id == 900)
    assert turns == [(0, "user", "is it beta?"), (1, "assistant", transcript.split("Assistant:\n")[1])]
    assert [(r.role, r.text) for r in found if r.conv_id == 901] == [("user", "")]
    assert [(r.role, r.text) for r in found if r.conv_id is None] == [("user", "hello there?")]
    assert sum(r.conv_id == 902 for r in found) == 2
    assert chat.format_turns(spark, rows_of(spark, rows).limit(0)).count() == 0


def test_marks_inside_a_message_do_not_open_turns(spark):
    text = "Write <|end|> and then <|assistant|> to go on."
    rows = spark.createDataFrame([(1, 0, "user", text)], "conv_id long, turn long, role string, text string")
    turn = chat.format_turns(spark, rows).first()
    assert turn.text == text and turn.rendered == chat.TURN.format(role="user", text=text.replace("<|", "<\\|"))
