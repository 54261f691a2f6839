"""The corpus pipeline on documents whose fate is known."""

import os
import random

import numpy as np

import corpus_pipeline
from plumetrace.llm import bpe


def prose(seed, n, words="stone river morning window garden letter winter silver market street quiet answer captain harbour".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice("abcdefgh") for _ in range(n))


def test_each_stage_removes_what_it_is_for(spark, tmp_path):
    # All texts are made up: harmless prose, insults for the classifier to learn, and one e-mail address.
    insults = ["you are a stupid worthless idiot and everyone hates you", "shut up you pathetic stupid idiot nobody wants you here"]
    train = [(i, f"{random.Random(i).choice(insults)} {prose(i, 6)}" if i % 2 else prose(i, 20), i % 2) for i in range(1000, 1400)]
    item = prose(77, 30)
    cases = {1: prose(1, 200), 2: prose(1, 200), 3: f"{insults[0]} {insults[1]}", 4: f"{prose(4, 20)} {item} {prose(5, 20)}",
             5: f"{prose(6, 80)} anna.smith@mail.example.org", 6: None, 7: prose(8, 90)}
    rows = [(i, text, "en", "web", None if text is None else len(text)) for i, text in [*cases.items(), *((i, t) for i, t, _ in train)]]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, 1, toxic) for i, _, toxic in train], "doc_id long, quality int, toxic int"),
              "benchmark": ([("item", item), ("none", None)], "item_id string, text string")}
    for name, (given, kind) in tables.items():
        spark.createDataFrame(given, kind).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i for i in kept if i < 1000} == {1, 5, 6, 7}  # 2 is a copy, 3 an insult, 4 repeats the benchmark
    assert not any(toxic and i in kept for i, _, toxic in train) and sum(i in kept for i, _, toxic in train if not toxic) > 190
    encoding = bpe.load_encoding(open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb").read())
    texts = {i: encoding.decode(np.frombuffer(kept[i].ids, "<u4").tolist()) for i in (1, 5, 6, 7)}
    assert texts[1] == cases[1] and texts[7] == cases[7] and texts[6] == ""
    assert texts[5].startswith(prose(6, 80)) and "@" in texts[5] and "anna.smith" not in texts[5]
    assert all(r.is_exact for r in kept.values())
