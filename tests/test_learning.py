"""Tests for the imputation and record linkage models, evaluated on labels unseen in training."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from tarn.plans import imputation, matching
from tarn.queries import people
from tarn.queries.common_sql import WITH_TABLES
from tarn.users import SATELLITE, SILVER
from tests.support.compare import to_multiset, collect_records, run_sql
from tests.support.exports import get_sample_export
from tests.support.rows import create_df, sha256_hex, satellite_row, silver_row, utc

# Maps each label to (query, known-value predicate, baseline feature extractor).
IMPUTATION_CASES = {
    "gender": (
        people.impute_gender,
        lambda gender: gender in ("female", "male"),
        lambda user: user["first_name"] and user["first_name"][-2:],
    ),
    "country": (people.impute_country, bool, lambda user: user["city"]),
}


def is_held_out(uuid):
    return sha256_hex(uuid)[0] in "012"


def most_common_label(labels):
    return min(Counter(labels).items(), key=lambda item: (-item[1], item[0]))[0]


def users_with_predictions(spark, export, label):
    """Return each user's latest profile and predicted label, grouped by dataset split."""
    query, is_known, _ = IMPUTATION_CASES[label]
    latest_profiles = run_sql(
        export, f"{WITH_TABLES} FROM latest ORDER BY uuid"
    ).to_pylist()
    splits = defaultdict(list)
    for user, row in zip(
        latest_profiles,
        collect_records(query(spark, export).orderBy("uuid")),
        strict=True,
    ):
        labelled_split = "held_out" if is_held_out(user["uuid"]) else "train"
        assert row["user_set"] == (
            labelled_split if is_known(user[label]) else "unlabelled"
        )
        splits[row["user_set"]].append(user | {"predicted": row[f"predicted_{label}"]})
    return splits


@pytest.mark.parametrize("label", IMPUTATION_CASES)
def test_held_out_accuracy_is_at_most_two_points_below_baseline(spark, label):
    splits = users_with_predictions(spark, get_sample_export("sf0.1"), label)
    get_feature = IMPUTATION_CASES[label][2]
    labels_by_feature = defaultdict(list)
    for user in splits["train"]:
        labels_by_feature[get_feature(user)].append(user[label])
    baseline = {
        value: most_common_label(labels)
        for value, labels in labels_by_feature.items()
        if value is not None
    }
    default = (
        "female"
        if label == "gender"
        else most_common_label(user[label] for user in splits["train"])
    )

    held_out = splits["held_out"]
    n_correct = sum(user["predicted"] == user[label] for user in held_out)
    n_baseline_correct = sum(
        baseline.get(get_feature(user), default) == user[label] for user in held_out
    )
    assert len(held_out) > 200
    assert n_correct >= n_baseline_correct - 0.02 * len(held_out)


@pytest.mark.parametrize("export", ["odd", "empty"])
@pytest.mark.parametrize("label", IMPUTATION_CASES)
def test_all_predicted_labels_appear_in_training_set(spark, exports, label, export):
    splits = users_with_predictions(spark, exports[export], label)
    predicted = {user["predicted"] for users in splits.values() for user in users}
    assert predicted <= {user[label] for user in splits["train"]}


def test_held_out_labels_do_not_leak_into_training(spark):
    # Held-out users invert the training set's suffix-to-gender rule and have unique names.
    def make_user(index):
        uuid, is_female = f"u-{index}", index % 2 == 0
        name = f"{index}{'ia' if is_female != is_held_out(uuid) else 'ek'}"
        return silver_row(
            index, uuid, first_name=name, gender="female" if is_female else "male"
        )

    result = imputation.impute_gender(
        create_df(spark, SILVER, map(make_user, range(400)))
    )
    assert result.n_held_out > 50
    assert (result.accuracy, result.baseline_accuracy) == (0, 0)


def test_country_is_imputed_from_name_when_city_is_null(spark):
    country_surnames = [("Norway", "Hansen"), ("Peru", "Quispe"), ("Japan", "Sato")]
    rows = [
        silver_row(i, f"u-{i}", city=None, country=country, last_name=last_name)
        for i, (country, last_name) in enumerate(country_surnames * 100)
    ]
    result = imputation.impute_country(create_df(spark, SILVER, rows))
    assert result.accuracy == 1 and result.baseline_accuracy < 0.5


def test_empty_training_set_yields_default_gender_and_null_country(spark):
    silver_df = create_df(spark, SILVER, [silver_row(1, gender="other", country="")])
    assert to_multiset(imputation.impute_gender(silver_df).predictions) == {
        ("u-1", "unlabelled", "female"): 1
    }
    assert to_multiset(imputation.impute_country(silver_df).predictions) == {
        ("u-1", "unlabelled", None): 1
    }


def generate_people_with_duplicates(n_people, n_twins):
    """Return silver rows, satellite rows and the hash key pairs of `n_twins` duplicated people.

    Each duplicate has its own key and one resampled field. A third of all people share one email.
    """
    rng = Random(5)

    def make_profile():
        unique_email = f"{rng.getrandbits(40)}@example.com"
        return {
            "first_name": f"first {rng.randrange(60)}",
            "last_name": f"last {rng.randrange(600)}",
            "email": rng.choice([unique_email, unique_email, "nobody@example.com"]),
            "city": rng.choice([None, *(f"city {i}" for i in range(40))]),
            "dob_date": utc(1950, 1, 1) + timedelta(rng.randrange(18_000)),
        }

    def perturb(original):
        field = rng.choice(list(original))
        return original | {field: make_profile()[field]}

    profiles = {f"u-{i}": make_profile() for i in range(n_people)}
    satellite_rows = [
        satellite_row(uuid, **perturb(profile)) for uuid, profile in profiles.items()
    ]
    duplicates = {f"twin of u-{i}": perturb(profiles[f"u-{i}"]) for i in range(n_twins)}
    profiles |= duplicates
    silver_rows = [
        silver_row(offset, uuid, **profiles[uuid])
        for offset, uuid in enumerate(profiles)
    ]
    true_pairs = {
        frozenset([sha256_hex(uuid), sha256_hex(uuid.removeprefix("twin of "))])
        for uuid in duplicates
    }
    return silver_rows, satellite_rows, true_pairs


def test_matching_finds_injected_duplicates_and_ignores_placeholder_email(spark):
    silver_rows, satellite_rows, true_pairs = generate_people_with_duplicates(
        n_people=3000, n_twins=300
    )
    silver_df = create_df(spark, SILVER, silver_rows)
    satellite_df = create_df(spark, SATELLITE, satellite_rows)
    linkage = matching.learn_user_matching(silver_df, satellite_df)

    assert all(0.7 < model.m < 0.9 for model in linkage.fields.values())
    assert (
        linkage.fields["birth_date"].bits_if_equal
        > linkage.fields["city"].bits_if_equal
        > 0
    )
    links = to_multiset(linkage.links, "user_hk_a", "user_hk_b", "match_probability")
    predicted_pairs = {
        frozenset([a, b]) for a, b, probability in links if probability > 0.5
    }
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(predicted_pairs)


@pytest.mark.parametrize("export", ["sample", "odd", "empty"])
def test_match_pairs_are_unique_with_valid_weights_and_probabilities(
    spark, exports, export
):
    links = collect_records(people.learn_user_matching(spark, exports[export]))
    assert len({(link["user_hk_a"], link["user_hk_b"]) for link in links}) == len(links)
    assert all(link["user_hk_a"] < link["user_hk_b"] for link in links)
    assert all(0 <= link["match_probability"] <= 1 for link in links)
    for link in links:
        weights = (link[f"{name}_weight"] for name in matching.COMPARED_FIELDS)
        assert link["match_weight"] == pytest.approx(sum(weights))
