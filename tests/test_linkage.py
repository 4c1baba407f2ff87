"""Test record linkage of IDs, breeds, locations and unregistered visits against brute force or held-out labels."""

import random
from collections import Counter, defaultdict

import pytest

from pawledger.feeds import PLACEHOLDER_ID
from pawledger.operators.columns import with_columns
from pawledger.plans import linkage, locations, unregistered
from pawledger.plans.cleaning import clean_intakes, clean_outcomes
from pawledger.queries import analyses, inputs
from pawledger.queries.definitions import with_dependency_ctes
from tests.support import (
    assert_same_rows,
    event,
    brute_force_connected_components,
    read_records,
    rows,
    run_sql,
    table,
    write_tables,
)


def make_clean_intakes(spark, column, values):
    records = [
        event(seq, "a", "2020-01-01", **{column: value})
        for seq, value in enumerate(values)
    ]
    return clean_intakes(table(spark, "intakes_raw", records))


def one_edit_apart(a, b):
    shorter, longer = sorted([a.lower(), b.lower()], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def brute_force_spelling_groups(counts):
    for group in brute_force_connected_components(
        set(counts) - {"Unknown"}, one_edit_apart
    ):
        canonical = min(group, key=lambda spelling: (-counts[spelling], spelling))
        yield from (
            (word, counts[word], canonical, len(group), sum(map(counts.get, group)))
            for word in group
        )


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
def test_breed_clusters_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    counts = Counter(
        breed for (breed,) in rows(inputs.intakes(spark, folder), "primary_breed")
    )
    assert_same_rows(
        analyses.breed_spelling_groups(spark, folder).collect(),
        brute_force_spelling_groups(counts),
    )


def test_breed_clusters_of_random_words_do_not_count_transposition_as_one_edit(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abÉé🐾:1", k=rng.randint(3, 7))) for _ in range(500)]
    words += ["xy", "yx", "q", "Unknown", "unknown", "Unknowm"]
    clusters_df = linkage.cluster_breed_spellings(
        make_clean_intakes(spark, "breed", words)
    )
    assert_same_rows(clusters_df.collect(), brute_force_spelling_groups(Counter(words)))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_reregistered_animal_links_match_python_reference(
    spark, request, tmp_path, folder
):
    folder = request.getfixturevalue(folder)
    birth_records = [
        row | {"datetime": row["date_of_birth"]}
        for row in read_records(folder, "outcomes_raw")
    ]
    dates_sql = with_dependency_ctes(
        "-- uses: parse_event_times\nSELECT source_seq, event_time::DATE FROM parse_event_times"
    )
    birth_dates = dict(
        run_sql(write_tables(tmp_path, outcomes_raw=birth_records), dates_sql)[1]
    )

    group_by_id, first_id_by_key = {}, {}
    for row in inputs.outcomes(spark, folder).filter("animal_id IS NOT NULL").collect():
        group = group_by_id.setdefault(row.animal_id, {row.animal_id})
        normalized_name = (row.name or "").replace("*", "").strip().lower()
        match_key = (
            normalized_name,
            birth_dates[row.source_seq],
            row.animal_type,
            row.primary_breed,
            row.sex_outcome,
            row.color,
        )
        if all(match_key):
            merged = (
                group
                | group_by_id[first_id_by_key.setdefault(match_key, row.animal_id)]
            )
            group_by_id |= dict.fromkeys(merged, merged)
    expected = [
        (animal_id, min(group), len(group)) for animal_id, group in group_by_id.items()
    ]
    assert_same_rows(
        analyses.link_reregistered_animals(spark, folder).collect(), expected
    )


def test_location_variants_are_merged_and_distinct_places_stay_separate(spark):
    # The addresses are fictional.
    places = {
        ("12 elm street in fenby (zq)", "address"): [
            "12 Elm St in Fenby (ZQ)",
            "12 Elm St, Fenby",
            "\t12  ELM STREET IN FENBY (ZQ)\xa0",
            '12 Elm St. in Fenby (ZQ), by the "blue" gate',
            "12 Elm St in Fenby (ZQ)\nNote: seen in a shed and " + "x " * 9000,
        ],
        ("13 elm street in fenby (zq)", "address"): ["13 Elm St in Fenby (ZQ)"],
        ("12 elm drive in fenby (zq)", "address"): ["12 Elm Dr in Fenby (ZQ) \\ alley"],
        ("ash road & elm street in fenby (zq)", "crossing"): [
            "Elm St/Ash Rd in Fenby (ZQ)",
            "Ash Road & Elm St in Fenby (ZQ) – café yard",
            "Elm Street And Ash Rd in Fenby (ZQ)",
        ],
        ("sandy lane in st ives", "street"): [
            "Sandy Ln in St Ives",
            "Sandy Lane in St. Ives, rear lot",
        ],
        ("fenby (zq)", "town"): [
            "Fenby (ZQ)",
            "fenby(zq)",
            "Fenby, seen in a shed",
            "Fenby (near 3 oaks)",
        ],
        ("12 elm street in oakby", "address"): [
            "12 Elm St, Oakby",
            "12 Elm St, Oakby, in the yard and lane",
        ],
        ("ash road & elm street", "crossing"): [
            "Elm St/Ash Rd",
            "Ash Road & Elm Street; in a box, 2 pups",
        ],
    }
    raw_locations = [
        spelling for spellings in places.values() for spelling in spellings
    ]
    result = locations.standardize_locations(
        make_clean_intakes(
            spark, "found_location", [*raw_locations * 2, None, " ", "N/A"]
        )
    )
    expected = [
        (text, *place, len(texts), 2 * len(texts))
        for place, texts in places.items()
        for text in texts
    ]
    assert_same_rows(result.drop("town", "intake_count").collect(), expected)


def test_every_sample_intake_with_a_location_is_standardized(spark, data_dir):
    result = analyses.standardize_found_locations(spark, data_dir).collect()
    count_sql = with_dependency_ctes(
        "-- uses: located_intakes\nSELECT count(*), count(DISTINCT place) FROM located_intakes"
    )
    ((located_count, spelling_count),) = run_sql(data_dir, count_sql)[1]
    assert sum(row.intake_count for row in result) == located_count
    assert 0.8 * spelling_count < len({row.place for row in result}) < spelling_count
    addresses = [row for row in result if row.place_kind == "address"]
    assert addresses
    assert all(
        row.place.split()[0] == row.found_location.split()[0].lower()
        for row in addresses
    )
    assert all(
        row.town in " ".join(row.found_location.lower().replace(".", "").split())
        for row in result
    )


def test_matches_entire_litter_and_disambiguates_similar_animals_by_age(
    spark, tiny_blocks
):
    def make_intake(seq, day, age, **fields):
        return event(
            seq, PLACEHOLDER_ID, f"2020-06-{day}", age_upon_intake=age, **fields
        )

    def make_outcome(seq, day, birth_date, **fields):
        return event(seq, None, f"2020-06-{day}", date_of_birth=birth_date, **fields)

    intakes = [make_intake(seq, 10, "2 weeks", color="Oat") for seq in range(40)]
    outcomes = [make_outcome(seq, 20, "2020-05-25", color=" OAT") for seq in range(40)]
    intakes += [
        make_intake(50, 10, "5 years"),
        make_intake(51, 11, "1 year"),
        make_intake(52, 25, "1 year"),
    ]
    outcomes += [make_outcome(50, 12, "2015-01-01"), make_outcome(51, 13, "2019-01-01")]
    intakes += [
        make_intake(53, 10, None, color="Ink"),
        make_intake(54, 10, None, color="Ash", name="Pip"),
    ]
    outcomes += [
        make_outcome(53, 15, None, color="Ink"),
        make_outcome(54, 11, None, color="Ash", name="Wob"),
    ]
    intakes += [event(55, "A0000000001", "2020-06-10")]

    matched_df = unregistered.match_visits(
        clean_intakes(table(spark, "intakes_raw", intakes)),
        clean_outcomes(table(spark, "outcomes_raw", outcomes)),
    )
    actual = {
        row.intake_seq: (row.outcome_seq, row.evidence) for row in matched_df.collect()
    }
    assert {actual.pop(seq) for seq in range(40)} == {
        (seq, "birth_date") for seq in range(40)
    }
    assert actual.pop(52) == actual.pop(54) == (None, None)
    assert actual == {50: (50, "birth_date"), 51: (51, "birth_date"), 53: (53, "looks")}


def test_matches_multi_year_unregistered_stay(spark):
    intakes_df = table(
        spark, "intakes_raw", [event(1, None, "2020-01-01", age_upon_intake="1 year")]
    )
    outcomes_df = table(
        spark,
        "outcomes_raw",
        [event(2, None, "2022-01-01", date_of_birth="2018-06-01")],
    )
    matched_df = unregistered.match_visits(
        clean_intakes(intakes_df), clean_outcomes(outcomes_df)
    )
    assert rows(matched_df, "outcome_seq", "length_of_stay_days", "evidence") == [
        (2, 731, "birth_date")
    ]


def test_visit_matching_precision_and_recall_with_masked_ids(spark, data_dir):
    intakes_df = inputs.intakes(spark, data_dir)
    outcomes_df = inputs.outcomes(spark, data_dir)
    seqs_by_animal = defaultdict(lambda: ([], []))
    for feed_index, df in enumerate((intakes_df, outcomes_df)):
        for animal_id, seq in rows(df, "animal_id", "source_seq"):
            seqs_by_animal[animal_id][feed_index].append(seq)
    true_matches = {
        intakes[0]: outcomes[0]
        for intakes, outcomes in seqs_by_animal.values()
        if len(intakes) == len(outcomes) == 1
    }

    masked_dfs = (
        with_columns(df, animal_id="''", name="''") for df in (intakes_df, outcomes_df)
    )
    matches = rows(
        unregistered.match_visits(*masked_dfs).dropna(subset="outcome_seq"),
        "intake_seq",
        "outcome_seq",
    )
    assert (
        len({intake for intake, _ in matches})
        == len({outcome for _, outcome in matches})
        == len(matches)
    )
    is_correct = [
        true_matches[intake] == outcome
        for intake, outcome in matches
        if intake in true_matches
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert sum(is_correct) >= 0.8 * len(true_matches)
