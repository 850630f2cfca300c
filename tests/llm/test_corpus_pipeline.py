import os
import random

from corpora import documents, sentence, vocabulary
from tokenizers import Tokenizer

import corpus_pipeline


def test_rows_with_missing_and_repeated_ids_are_judged_one_by_one(spark, scratch_dir):
    rng = random.Random(9)
    words = vocabulary(rng, 3000)
    clean = [sentence(rng, words, 60 + i) for i in range(6)]
    leaked, near = sentence(rng, words, 12), clean[0] + " end"
    # Made-up toxic texts, of which one has no id.
    toxic = [f"zork {sentence(rng, words, 8)} zork blarg" for _ in range(30)]
    rows = [(None, clean[0]), (None, clean[1]), (5, clean[2]), (5, clean[3]), (6, clean[4]), (6, clean[4]), (None, clean[5])]
    rows += [(None, clean[1]), (None, near), (5, f"{clean[3][:40]} {leaked}"), (None, leaked), (None, toxic[0])]
    labelled = [(100 + i, text) for i, text in enumerate(toxic[1:])] + [(200 + i, sentence(rng, words, 10)) for i in range(30)]
    tables = {
        "documents": documents(spark, rows + labelled).coalesce(1),
        "labels": spark.createDataFrame([(i, int(i < 200)) for i, _ in labelled], "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame([(1, leaked)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    got = corpus_pipeline.run(spark, scratch_dir).where("doc_id is null or doc_id < 100").collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    want = [(i, len(tokenizer.encode(text).ids)) for i, text in zip([None, None, 5, 5, 6, None], clean)]
    assert sorted((str(r.doc_id), r.length) for r in got) == sorted((str(i), n) for i, n in want)
