"""Licence notices among made-up paragraphs, and against a search for the known lines."""

import re

from strata.llm import licenses


def test_notices_are_found_and_ordinary_text_is_not(spark):
    plain = [(i, f"The cat number {i} is under the table and of the house.\nVersion {i} of the terms.", 0)
             for i in range(100, 160)]
    docs = spark.createDataFrame(plain + [
        (1, "Some text.\nReleased under the MIT License.\nMore text.", 0), (2, None, 0), (3, "", 0),
        (4, "Intro words here. This work is licensed under the GNU General Public License, version 3. And so on.", 0),
        (None, "Licensed under the Apache License, Version 2.0.", 0), (1, "Licensed under CC BY-NC 4.0.", 0),
        (5, "word " * 50_000 + "\nLicensed under CC BY-NC 4.0.", 0), (5, "Licensed under CC BY-NC 4.0.", 0),
        (5, "Licensed under CC BY-NC 4.0.", 0)], "doc_id long, text string, family int")
    model = licenses.fit_license_model(docs)
    found = licenses.find_licenses(docs, model).where("family <> 'unknown'").collect()
    assert sorted((repr(r.doc_id), r.paragraph, r.family) for r in found) == [
        ("1", 0, "cc-by-nc"), ("1", 1, "mit"), ("4", 0, "gpl"), ("5", 0, "cc-by-nc"), ("5", 0, "cc-by-nc"),
        ("5", 1, "cc-by-nc"), ("None", 0, "apache-2.0")]
    assert licenses.find_licenses(docs.where("false"), model).count() == 0
    assert licenses.fit_license_model(docs.where("false")).labels[0] == "none"


def test_wrapped_and_other_notices(spark):
    plain = [(i, f"The cat number {i} is under the table and of the house.\nVersion {i} of the terms.")
             for i in range(100, 160)]
    docs = spark.createDataFrame(plain + [
        (1, "/*\n * Redistribution and use in source and binary forms, with or without\n"
            " * modification, are permitted provided that the following conditions\n * are met:\n */"),
        (2, "# This program is free software: you can redistribute it and/or modify\n"
            "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation."),
        (3, "Some text.\nThis is free and unencumbered software released into the public domain.\nMore text."),
        (4, "Permission to use, copy, modify, and distribute this software for any\n"
            "purpose with or without fee is hereby granted, provided that the above")], "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.fit_license_model(docs)).collect()
    got = {(r.doc_id, r.family) for r in found}
    assert {(1, "bsd"), (2, "gpl"), (3, "unknown"), (4, "unknown")} <= got
    assert {i for i, _ in got} == {1, 2, 3, 4}


def test_documents(spark, sf001):
    want = {(r.doc_id, i) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()
            for i, line in enumerate((r.text or "").split("\n")) if re.search(r"\b[Ll]icensed? ", line) or "License" in line}
    found = licenses.document_licenses(spark, sf001).collect()
    assert want and {(r.doc_id, r.paragraph) for r in found if r.family != "unknown"} == want
    assert len(found) < 1.2 * len(want)


def test_model_learns_from_every_paragraph(spark):
    # Made-up texts: only the last hundredth of them uses a pair of words that the notices have too.
    texts = [(f"Line {i} is plain.",) for i in range(9_900)] + [(f"Line {i} is subject to rain.",) for i in range(9_900, 10_000)]
    usual, rare = (spark.createDataFrame(rows, "text string") for rows in (texts[:9_900], texts))
    before, after = (licenses.fit_license_model(docs).weights["subject to"] for docs in (usual, rare))
    assert after[0] - max(after[1:]) > before[0] - max(before[1:]) + 0.1
    copies = licenses.fit_license_model(rare.union(rare)).weights["subject to"]
    assert all(abs(a - b) < 1e-3 for a, b in zip(copies, after))
