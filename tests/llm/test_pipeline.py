import random

import corpus_pipeline
from helpers import frame, prose

#: Made-up sample texts.
ENGLISH = """The new city library opened yesterday in the centre of town, and hundreds of people came to see the building. There is
room for children and adults, and visitors can read books, listen to music or work in peace. The design took three years, and it cost
more than had been expected at first. The people who live nearby are pleased and hope that it will stay open in the evenings too."""
DUTCH = """De nieuwe bibliotheek van de stad werd gisteren in het centrum geopend, en honderden mensen kwamen naar het gebouw kijken.
Er is plaats voor kinderen en volwassenen, en bezoekers kunnen er boeken lezen, naar muziek luisteren of rustig werken. Het ontwerp
duurde drie jaar en kostte meer dan men eerst had verwacht. De mensen die in de buurt wonen zijn tevreden en hopen dat het ook in de
avond open blijft."""


def test_stages_keep_clean_documents_and_drop_copies(spark, scratch_dir):
    texts = {i: prose(i, 60 + i, 5000) for i in range(60)}
    texts |= {100: texts[3], 101: texts[4] + "  ", 102: texts[50] + " more", 103: None, 104: "12 34"}
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    base = f"{scratch_dir}/corpus"
    frame(spark, rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    docs, kept = spark.read.parquet(f"{base}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base)
        assert after.columns == docs.columns
        docs = after
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == set(texts) - {103, 104} and kept[2] == set(range(60)) and kept[3] <= kept[2]
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.collect()} == kept[3]


def test_long_texts_in_other_languages_go_and_short_known_ones_stay(spark):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(ENGLISH.split(), k=80)) for i in range(40)}
    texts |= {50: ENGLISH, 51: "the library", 52: "in town", 53: "people " * 300, 60: DUTCH, 61: DUTCH * 5}
    rows = [(i, t, "en" if i < 40 else None) for i, t in texts.items()] + [(None, ENGLISH, None), (None, DUTCH, None)]
    kept = corpus_pipeline.keep_known_languages(spark, frame(spark, rows, "doc_id long, text string, lang string"), "").collect()
    assert {r.doc_id for r in kept} == set(texts) - {60, 61} | {None} and [r.text for r in kept if r.doc_id is None] == [ENGLISH]
