"""All stages of the corpus preparation over a small corpus with odd rows."""

import random

import pytest

import corpus_pipeline

WORDS = "the of and light house river stone green walk under over night paper glass train water bridge".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def run(spark, folder, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return {r.doc_id: r for r in corpus_pipeline.run(spark, str(folder)).collect()}


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(6)
    clean = [(i, prose(rng, 60), "en", "web", None) for i in range(80)]
    passage = prose(rng, 20)
    odd = [(100, clean[3][1], "en", "web", None), (101, f"{prose(rng, 30)} {passage} {prose(rng, 30)}", "en", "web", None),
           (102, None, None, None, None), (103, "", "en", None, None), clean[5], (None, prose(rng, 50), "en", None, None),
           (104, prose(rng, 30_000), "en", "web", None), (105, "zqx jvk " * 80, "en", "web", None)]
    found = run(spark, tmp_path, clean + odd, [(i, 1, 0) for i in range(80)] + [(105, 0, 1)], [("b1", passage), ("b2", None)])
    assert {i for i in range(80)} - found.keys() <= {5} and 104 in found
    assert not {100, 101, 105} & found.keys()
    assert all(found[i].decoded == clean[i][1] and found[i].n_tokens == len(found[i].ids) for i in range(5))


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_no_documents(spark, tmp_path, labels):
    assert run(spark, tmp_path, [], labels, []) == {}
