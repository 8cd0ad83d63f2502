import numpy as np

from teamusage.llm import language_id
from teamusage.llm.language_id import document_scores, gradients, identify, train

# Made-up sentences in two invented languages.
WORDS = {"aa": ["tolo", "mano", "rilo", "sona"], "bb": ["shrk", "grnt", "wksh", "thrp"]}


def sentences(n, seed=1):
    rng = np.random.default_rng(seed)
    return [(" ".join(rng.choice(WORDS[lang], 30)), lang) for lang in list(WORDS) * n]


def test_gradients_agree_with_finite_differences(monkeypatch):
    monkeypatch.setattr(language_id, "STEPS", 1)
    net = train([b"abc", b"xyz"], ["aa", "bb"])
    windows = np.array([[97, 98, 99, 0], [120, 121, 122, 97]], np.uint8)
    sizes, truth = np.array([3, 4]), np.array([0, 1])

    def loss():
        total = 0.0
        for t in range(4):
            upto = [net.label(windows, np.where(sizes > t, k, 0)) for k in (t + 1, t)]
            for i in range(2):
                if sizes[i] > t:
                    total -= np.log(upto[0][i, truth[i]] - upto[1][i, truth[i]])
        return total / sizes.sum()

    for weights, slope in zip(net.weights(), gradients(net, windows, sizes, truth)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept = weights[at].copy()
        weights[at] = kept + 0.01
        above = loss()
        weights[at] = kept - 0.01
        below = loss()
        weights[at] = kept
        assert abs((above - below) / 0.02 - slope[at]) < 0.02 * max(1, abs(slope[at])) + 2e-3


def test_held_out_texts_are_identified(spark):
    rows = [(i, t, lang, "old") for i, (t, lang) in enumerate(sentences(40))]
    rows += [(900, None, "aa", "x"), (901, "12 34 !!", "aa", "x"), (902, "", None, "x"), (903, "tolo " * 30_000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    out = identify(docs, docs.where("doc_id < 40 or doc_id >= 900")).collect()
    assert len(out) == len(rows)
    found = {r.doc_id: (r.lang_pred, r.score) for r in out}
    held_out = [found[i][0] == lang for i, _, lang, _ in rows if 40 <= i < 900]
    assert np.mean(held_out) > 0.95
    assert found[900] == found[901] == found[902] == ("und", 0.0) and found[903][0] == "aa"
    assert all(0 <= s <= 1 for _, s in found.values())
    assert identify(docs.limit(0)).count() == 0


def test_no_training_rows_gives_undetermined():
    assert document_scores(train([], []), ["abc", None])[0] == ["und", "und"]
