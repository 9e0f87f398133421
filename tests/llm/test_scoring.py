import math
import random
from collections import Counter

import pytest

from shoplens.llm import exchange
from shoplens.llm.scoring import document_scores


def plain_scores(texts):
    counts, total, out = Counter(), 0, []
    split = [(t or "").lower().split() for t in texts]
    for ws in split:
        total += len(ws)
        counts.update(tuple(ws[i:i + n]) for n in (1, 2, 3) for i in range(len(ws) - n + 1))
    for ws in split:
        s = 0.0
        for i in range(len(ws)):
            for n in (3, 2, 1):
                gram = tuple(ws[i + 1 - n:i + 1]) if i + 1 >= n else ()
                if gram and (n == 1 or counts[gram] >= 2):
                    s += math.log(0.4 ** (3 - n) * counts[gram] / (counts[gram[:-1]] if n > 1 else total))
                    break
        out.append(s)
    return out


@pytest.mark.parametrize("block", [200, exchange.BLOCK_BYTES])
def test_scores_equal_counting_by_hand(spark, save, monkeypatch, block):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", block)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", block)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 60))) for _ in range(40)] + [None, "", "Solo"]
    folder = save(documents=([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, block long"))
    got = {r.doc_id: r for r in document_scores(spark, folder).collect()}
    for i, want in enumerate(plain_scores(texts)):
        assert got[i].log_score == pytest.approx(want), texts[i]
        assert (got[i].per_word is None) == (got[i].n_words == 0)


def test_no_documents(spark, save):
    assert document_scores(spark, save(documents=([], "doc_id long, text string"))).count() == 0
