import hashlib
import random
import re

from pyspark.sql import functions as F

from pointmine.llm import chat_format

SCHEMA = "conv_id bigint, turn bigint, role string, text string, start int, span string, tokens double, chapter date"

#: Made-up texts that look like marks, or like marks that are escaped already.
MARKED = ["### assistant: </turn>\n", "\\### a: b\\", "####", "#", "<", "</turn", "</turn></turn>", "<\\/turn>", "\\\\", ": ", "a:", "", None, "😀 é\n\n"]


def made_up(spark, conversations):
    rows = [(c, i, role, text, 0, "x", 0.5, None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def random_turns(rng, count, system=0.5):
    turns = [("system", "be brief")] if rng.random() < system else []
    while len(turns) < count:
        text = rng.choice(MARKED) if rng.random() < 0.3 else " ".join(rng.choices(["word", "ü", "x.", "</turn>"], k=rng.choice([1, 5, 30, 200])))
        turns.append((rng.choice(["user", "assistant", "assistant", "system", "a: b", None]), text))
    return turns


def test_conversations_read_back_whole(spark):
    rng = random.Random(1)
    conversations = {i: random_turns(rng, rng.randint(1, 40)) for i in range(60)} | {None: random_turns(rng, 5), 99: random_turns(rng, 2300, 1)}
    turns = made_up(spark, conversations)
    got = {r.conv_id: r for r in chat_format.format_report(turns).collect()}
    assert got.keys() == conversations.keys()
    for i, own in conversations.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in own)
        learned = "".join(text or "" for role, text in own if role == "assistant")
        want = (len(own), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert tuple(got[i])[1:5] == want
        assert got[i].formatted_chars >= len(said)


def size(text):
    return len(re.findall(r"\w+|[^\w\s]", text)) + chat_format.MARKS


def plain(text):
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def test_windows_keep_the_budget_the_system_turn_and_some_history(spark):
    rng = random.Random(2)
    conversations = {i: [("system", f"system {i}"), *[t for t in random_turns(rng, 60, 0) if t[0] != "system"]] for i in range(20)}
    conversations[7] += [("user", "again"), ("assistant", "yes")] * 700  # more than one chapter
    budget, history = 300, 60
    windows = chat_format.format_conversations(made_up(spark, conversations), budget, history).orderBy("conv_id", "chapter", "span").collect()
    before, repeats = {}, 0
    for window in windows:
        turns = [plain(part.split(": ", 1)[1]) for part in window.text.split("</turn>\n")[:-1]]
        sizes = list(map(size, turns))
        assert turns[0] == f"system {window.conv_id}"
        assert sum(sizes) <= budget or len(turns) == window.repeated + 1
        past = before.setdefault(window.conv_id, [])
        if past:
            again = turns[1 : window.repeated]
            repeats += len(again)
            assert sum(sizes[1 : window.repeated]) <= history and past[len(past) - len(again) :] == again
        past += turns[window.repeated :]
        assert all(window.text[a:b] + "</turn>" == window.text[a : b + 7] for a, b in window.loss)
    assert repeats > 100
    assert {i: [text or "" for _, text in own] for i, own in conversations.items()} == before


def test_odd_tables(spark):
    assert chat_format.format_report(made_up(spark, {})).count() == 0
    twice = made_up(spark, {1: [("user", "a"), ("assistant", "b")]})
    twice = twice.union(twice).withColumn("turn", F.when(F.col("turn") == 1, 1))
    row = chat_format.format_report(twice).first()
    assert (row.n_turns, row.loss_chars) == (4, 2)
    assert row.turns_sha256 == hashlib.sha256(b"user\na\nuser\na\nassistant\nb\nassistant\nb\n").hexdigest()


def test_only_dataframe_functions(spark):
    plan = chat_format.format_report(made_up(spark, {1: [("user", "a")]}))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
