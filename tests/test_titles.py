"""Titles found by a part of them, against comparing every text with every title."""

import random

from marquee.operators.titles import containing_titles


def test_parts_find_what_comparing_all_titles_finds(spark):
    rng = random.Random(6)
    words = ["Mission", "impossible", "the", "The", "ÉTÉ", "été", "a", "of", "漢字", "🙂", "II", ":", "Moon", "moonlight", "  "]
    titles = [(i, " ".join(rng.choices(words, k=rng.randint(1, 5)))) for i in range(400)] + [(900, "Mission: Impossible"), (901, None)]
    whole = [t for _, t in titles if t]
    cut = lambda t: t[(at := rng.randrange(len(t))):at + rng.randint(1, 12)]
    texts = ["mission", "MISSION: IMP", "Mission Impossible", "x", "", "  ", None, " Moon ", *(cut(rng.choice(whole)) for _ in range(600))]
    found = containing_titles(spark.createDataFrame([(t,) for t in texts], "text string"),
                              spark.createDataFrame(titles, "movie_id long, title string")).collect()
    assert len(found) == len({r.text for r in found})
    fold = lambda t: t.strip().lower()
    expected = {}
    for text in {t for t in texts if t and t.strip()}:
        held = [(len(t.strip()), i) for i, t in titles if t and fold(text) in fold(t)]
        if held:
            expected[text] = min(held)[1]
    assert {r.text: r.movie_id for r in found} == expected
