"""Licence lookup: variants of one text match, other texts do not."""

from orderstar.llm.licence_lookup import LICENCE_TEXTS, canonical, find_licences, known_licences

MIT = (LICENCE_TEXTS / "MIT.txt").read_text()


def test_known_texts_are_distinct():
    texts = [canonical(p.read_text()) for p in LICENCE_TEXTS.glob("*.txt")]
    assert len(set(texts)) == len(texts) and all(len(t) > 300 for t in texts)
    assert canonical(MIT).startswith("permission is hereby granted")


def test_variants(spark):
    body = MIT.split("\n\n", 2)[2]
    same = [
        MIT, MIT.upper(), body, "The MIT License (MIT)\n\nCopyright 2019-2021 Ana Nym\n© Someone Else\nAll rights reserved.\n\n" + body,
        "\n".join("# " + line for line in body.replace(", ", ",\n").splitlines()),
        body.replace("sublicense", "sub-licence").replace("HOLDERS", "OWNERS").replace('"', "''"),
    ]
    other = [body.replace("without restriction", "with restriction"), body + "\nNo harm.", MIT[:500], None, "", " \n", "Copyright 2020 X", "x " * 300_000]
    rows = [(i, t, "x") for i, t in enumerate(same + other)] + [(0, MIT, "x"), (None, MIT, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    got = sorted(((r.doc_id, r.licence) for r in find_licences(df, known_licences(spark)).collect()), key=str)
    want = [(i, "MIT" if i is None or i < len(same) else None) for i, _, _ in rows]
    assert got == sorted(want, key=str)
    assert find_licences(df.limit(0), known_licences(spark)).collect() == []


def test_long_licences_are_found_with_and_without_their_appendix(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    whole = [(n, (LICENCE_TEXTS / f"{n}.txt").read_text()) for n in names]
    end = "END OF TERMS AND CONDITIONS"
    rows = whole + [(n, t[: t.index(end) + len(end)]) for n, t in whole if end in t]
    rows += [(n, "Copyright 2021 Ana Nym\n\n" + t.replace(", ", ",\n")) for n, t in whole]
    rows += [(None, t + "\nNot for use on Sundays.") for _, t in whole]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.licence for r in find_licences(df, known_licences(spark)).collect()}
    assert got == {i: n for i, (n, _) in enumerate(rows)}
