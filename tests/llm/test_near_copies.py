"""What is compared and returned where many texts are alike."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from salesloom.llm import near_copies


def test_alike_texts_give_few_links_and_no_pair_is_aligned_twice(monkeypatch):
    # Made-up texts: versions of one passage, each a class of its own, many of them just beyond the limit.
    rng = random.Random(2)
    passage = [f"word{i}" for i in range(70)]
    texts = [" ".join(f"new{rng.random()}" if rng.random() < 0.11 else w for w in passage) for _ in range(90)]
    words = [near_copies.words_of(t) for t in texts]
    bags = [np.bincount(np.array(w, np.uint64).astype(np.int64) % near_copies.BUCKETS, minlength=near_copies.BUCKETS) for w in words]
    sketches = [near_copies.order_sketches(t).view(np.int64).tolist() for t in texts]
    shared = {group for group, n in Counter(g for own in sketches for g in own).items() if n > 1}
    aligned, share = [], near_copies.aligned_share
    monkeypatch.setattr(near_copies, "aligned_share", lambda a, b: aligned.append((tuple(a), tuple(b))) or share(a, b))
    classes, most = list(range(len(texts))), 0
    for group in shared:
        own = [i for i, s in enumerate(sketches) if group in s]
        links = near_copies.cell_links(pa.table({
            "node": pa.array(own), "class": pa.array(own), "group": pa.array([group] * len(own)),
            "part": pa.array([0] * len(own)), "home": pa.array([True] * len(own)),
            "groups": pa.array([[g for g in sketches[i] if g in shared] for i in own]),
            "words": pa.array([len(words[i]) for i in own]), "over": pa.array([0] * len(own)),
            "counts": pa.array([bags[i].astype(np.uint8).tobytes() for i in own]), "text": pa.array([texts[i] for i in own])}))
        assert len(links) < len(own)
        most = max(most, len(own))
        for a, b in links:
            low, high = sorted((classes[a], classes[b]))
            classes = [low if c == high else c for c in classes]
    assert most > 20 and len(set(aligned)) == len(aligned)
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if expected[a] != expected[b] and set(sketches[a]) & set(sketches[b]) and share(words[a], words[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    assert classes == expected
