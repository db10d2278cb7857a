import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from airtally.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    get_standard_templates,
)
from airtally.llm.licenses import scan_licenses
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, collect_by_id, generate_text


def create_files_df(spark, rows):
    return spark.createDataFrame(rows, "path string, text string")


def format_as_comment(text):
    return (
        textwrap.fill(
            " ".join(text.split()), 60, initial_indent="# ", subsequent_indent="# "
        )
        + "\n"
    )


def brute_force_max_cosines(passages, templates):
    """Return each passage's maximum TF-IDF cosine similarity per license by comparing it with every template."""

    def count_terms(text):
        words = re.findall(
            r"[a-z]+\d*|\d+(?:\.\d+)?", text.lower().replace("licenc", "licens")
        )
        return Counter([*words, *pairwise(words)])

    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in templates for term in count_terms(text)
        }
    )
    max_idf = 1 + math.log(len(dict(templates)) + 1)

    def to_unit_vector(text):
        weights = {
            term: (1 + math.log(n)) * (max_idf - math.log(doc_freq[term] + 1))
            for term, n in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    template_vectors = [(name, to_unit_vector(text)) for name, text in templates]
    max_cosines = {}
    for passage in passages:
        passage_vector, max_cosines[passage] = to_unit_vector(passage), Counter()
        for name, template_vector in template_vectors:
            cosine = sum(
                weight * template_vector.get(term, 0)
                for term, weight in passage_vector.items()
            )
            max_cosines[passage][name] = max(
                max_cosines[passage][name], round(cosine, 9)
            )
    return max_cosines


def test_inherits_license_from_nearest_ancestor_license_file(spark):
    # Synthetic test data.
    code = generate_text(1, 400)
    file_tree = {
        "app/LICENSE.md": (
            "MIT License\n\nCopyright (c) 2020 Someone\n\n" + LICENSE_TEXTS["MIT"][0],
            "MIT",
            None,
        ),
        "app/main.py": (code, "MIT", "app/LICENSE.md"),
        "app/a/b/c/deep.py": (code, "MIT", "app/LICENSE.md"),
        "app/a/license.py": ("Released under the ISC License.", "ISC", None),
        "app/a/LICENSE": ("Ask us about a licence.", "MIT", "app/LICENSE.md"),
        "app/vendor/COPYING": (
            f"{LICENSE_TEXTS['GPL-2.0'][1]}\n\n{code}",
            "GPL-2.0",
            None,
        ),
        "app//vendor/x/lib.c": (code, "GPL-2.0", "app/vendor/COPYING"),
        "app/vendor/own.py": (
            format_as_comment(LICENSE_TEXTS["Apache-2.0"][0]) + code,
            "Apache-2.0",
            None,
        ),
        "app/vendor2/lib.c": (code, "MIT", "app/LICENSE.md"),
        "app/bsd.c": (
            format_as_comment(
                "(c) X. All rights reserved. " + LICENSE_TEXTS["BSD-3-Clause"][0]
            ),
            "BSD-3-Clause",
            None,
        ),
        "app/lesser.c": (
            format_as_comment(
                LICENSE_TEXTS["LGPL-3.0"][0].replace("program", "library")
            ),
            "LGPL-3.0",
            None,
        ),
        "app/closed.txt": (f"{code}\nAll rights reserved.", ALL_RIGHTS_RESERVED, None),
        "other/last.txt": (
            f"{generate_text(2, 100_000)}\nLicenced under CC BY-NC 4.0",
            "CC-BY-NC-4.0",
            None,
        ),
        "other/car.txt": ("She renewed her license under the new rules.", None, None),
    }
    result_df = scan_licenses(
        create_files_df(
            spark, [(path, text) for path, (text, _, _) in file_tree.items()]
        )
    )
    assert collect_by_id(result_df, "license", "stated_in") == {
        path: (name, name and (source or path))
        for path, (_, name, source) in file_tree.items()
    }


def test_each_template_matches_its_own_license(spark):
    templates = dict(enumerate(get_standard_templates()))
    result_df = scan_licenses(
        create_files_df(spark, [(str(i), text) for i, (_, text) in templates.items()])
    )
    assert collect_by_id(result_df, "license", "score") == {
        str(i): (name, 1) for i, (name, _) in templates.items()
    }


def test_scores_by_cosine_similarity_and_breaks_ties_by_name(spark):
    templates = [
        ("B", "license to copy copy"),
        ("A", "license to copy copy"),
        ("C", "no license to sell"),
    ]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def to_unit_vector(text):
        idf = {
            term: 1
            + math.log(
                4
                / (1 + sum(term in count_terms(template) for _, template in templates))
            )
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = {"a license to copy": "A", "license to sell it": "C"}
    actual = collect_by_id(
        scan_licenses(
            create_files_df(spark, [(text, text) for text in expected]), templates, 0.1
        ),
        "license",
        "score",
    )
    for text, name in expected.items():
        cosine = sum(
            weight * to_unit_vector(dict(templates)[name]).get(term, 0)
            for term, weight in to_unit_vector(text).items()
        )
        assert actual[text] == (name, pytest.approx(cosine))


def test_detects_name_only_license_notices(spark):
    # Synthetic test data.
    code = generate_text(1, 400)
    file_tree = {
        "app/LICENSE": (LICENSE_TEXTS["MIT"][0], "MIT", None),
        "app/photo.txt": (
            f"{code}\nDistributed under CC BY-NC 4.0.\n{code}",
            "CC-BY-NC-4.0",
            None,
        ),
        "app/data/LICENSE": ("CC BY-NC 4.0", "CC-BY-NC-4.0", None),
        "app/data/a/rows.txt": (code, "CC-BY-NC-4.0", "app/data/LICENSE"),
        "app/art/COPYING": ("cc by-sa 4.0", "CC-BY-SA-4.0", None),
        "app/art/logo.txt": (code, "CC-BY-SA-4.0", "app/art/COPYING"),
    }
    result_df = scan_licenses(
        create_files_df(
            spark, [(path, text) for path, (text, _, _) in file_tree.items()]
        )
    )
    assert collect_by_id(result_df, "license", "stated_in") == {
        path: (name, source or path) for path, (_, name, source) in file_tree.items()
    }


@pytest.mark.parametrize("min_score", [0.3, 0.7, 1.0])
def test_finds_all_passages_at_or_above_min_score(spark, min_score):
    # Synthetic test data: a custom template, plus excerpts of every template and variants with words dropped.
    templates = [*get_standard_templates(), ("Own", "Do as you please")]
    rng, passages = random.Random(1), {
        "CC BY-NC 4.0",
        "Distributed under CC BY-NC 4.0.",
    }
    for _, text in templates:
        words = [word.rstrip(".") for word in text.split()]
        passages.add(" ".join(words))
        for _ in range(10):
            start, stop = sorted(rng.sample(range(len(words) + 1), 2))
            passages |= {
                " ".join(words[start:stop]),
                " ".join(word for word in words if rng.random() < 0.7),
            }
        passages |= {
            " ".join(word for word in words if len(word) <= max_length)
            for max_length in range(2, 10)
        }

    expected = {}
    for passage, cosines in brute_force_max_cosines(passages, templates).items():
        candidates = [
            (name == ALL_RIGHTS_RESERVED, -score, name)
            for name, score in cosines.items()
            if score >= min_score
        ]
        if candidates:
            _, negated_score, name = min(candidates)
            expected[passage] = (name, pytest.approx(-negated_score))
    files_df = create_files_df(spark, [(None, text) for text in passages]).select(
        col("text").alias("passage"), "*"
    )
    assert (
        collect_by_id(
            scan_licenses(files_df, templates, min_score).dropna(subset="license"),
            "license",
            "score",
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    notice = "Released under the MIT License."
    rows = [(None, None), (None, notice), ("", "")] + 2 * [
        ("LICENSE", notice),
        ("a/b", None),
    ]
    edge_case_df = create_files_df(spark, rows).withColumns(
        {
            name: lit("extra")
            for name in (*CONFLICTING_COLUMN_NAMES, "match", "digest", "license")
        }
    )
    result_df = scan_licenses(edge_case_df)
    assert result_df.columns == [
        *edge_case_df.drop("text").columns,
        "score",
        "stated_in",
    ]
    assert Counter(
        map(tuple, result_df.select("path", "license", "stated_in").collect())
    ) == {
        (None, None, None): 1,
        (None, "MIT", None): 1,
        ("", "MIT", "LICENSE"): 1,
        ("LICENSE", "MIT", "LICENSE"): 2,
        ("a/b", "MIT", "LICENSE"): 2,
    }
    assert scan_licenses(edge_case_df.limit(0)).isEmpty()
