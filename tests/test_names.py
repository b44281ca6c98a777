"""Names in several spellings: collations, merging namesakes and the mixed film calls."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from matinee.functions.text import CASE_INSENSITIVE_COLLATION
from matinee.operators.constraints import ConstraintError
from matinee.plans.actors.search import NAMED_ACTOR, similar_actors
from matinee.plans.drinks.additions import add_drinks_to_menus
from matinee.plans.drinks.prices import raise_drink_prices
from matinee.plans.films.calls import serve_film_calls
from matinee.plans.films.costs import avg_cost_by_genre_studio
from matinee.plans.films.lookups import films_by_actor_genre
from matinee.plans.films.registration import (
    register_films,
    register_films_by_budget,
    register_films_serial,
)
from matinee.plans.quality.duplicates import merge_duplicate_names
from matinee.sources.warehouse import Release, Warehouse
from tests.support import (
    NOON,
    assert_matches_reference,
    assert_same_rows,
    call,
    read_tables,
    write_tables,
)

BIRTH_DATE = dt.date(1990, 1, 1)


@pytest.fixture(scope="module")
def spellings(odd_dir, tmp_path_factory):
    """The odd tables twice: with one spelling of each name, and with many."""
    luck, tables = random.Random(), vars(read_tables(odd_dir))

    def uniform(name):
        return name.rstrip(" ").title()

    def varied(name):
        return luck.choice([str.lower, str.upper, str.title])(
            name
        ) + " " * luck.randrange(3)

    def respelled(row, spell):
        # A row that is delivered twice has to stay its own copy.
        luck.seed(repr(row))
        is_name = {key for key in vars(row) if key == "title" or key.endswith("_name")}
        return {
            key: spell(v) if key in is_name and v is not None else v
            for key, v in vars(row).items()
        }

    return [
        write_tables(
            tmp_path_factory.mktemp(spell.__name__),
            **{
                name: [respelled(row, spell) for row in rows]
                for name, rows in tables.items()
            },
        )
        for spell in (uniform, varied)
    ]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (similar_actors, {"actor_name": f"{NAMED_ACTOR.swapcase()} "}),
        (raise_drink_prices, {}),
        (add_drinks_to_menus, {}),
        (register_films, {}),
        (register_films_by_budget, {}),
        (register_films_serial, {}),
    ],
)
def test_ignoring_case_is_as_good_as_one_spelling(spark, spellings, job, options):
    uniform, varied = spellings
    assert_matches_reference(
        job(spark, varied, collation=CASE_INSENSITIVE_COLLATION, **options),
        job,
        uniform,
    )


def test_lookups_answer_each_spelling_that_was_asked(spark, tmp_path):
    genres = ["DRAMA ", "drama", " Drama", "Dráma"]
    data = write_tables(
        tmp_path,
        film=[(1, "Dawn", 10, 2000, 1, 1), (2, "Dusk", 21, 2000, 1, 2)],
        actor=[(1, "Éva ")],
        film_cast=[(1, 1)],
        lookup_entry=[
            (1, "genre", "Drama"),
            (2, "genre", "drama  "),
            (1, "studio", "Acme"),
        ],
        routine_call=[
            call(
                2 * n + kind,
                name,
                genre_name=genre,
                studio_name="ACME",
                actor_name="éVA",
            )
            for n, genre in enumerate(genres)
            for kind, name in enumerate(["avg_cost", "actor_films"])
        ],
    )
    assert films_by_actor_genre(spark, data).isEmpty()
    found = films_by_actor_genre(spark, data, collation=CASE_INSENSITIVE_COLLATION)
    assert_same_rows(found, [("éVA", genre, "Dawn", 10, 1) for genre in genres[:2]])
    for collation, means in {
        CASE_INSENSITIVE_COLLATION: [15, 15, None, None],
        "UNICODE_CI_AI": [None, 10, None, 10],
    }.items():
        answers = avg_cost_by_genre_studio(spark, data, collation=collation)
        assert answers.dtypes[:2] == [
            ("genre_name", "string"),
            ("studio_name", "string"),
        ]
        assert_same_rows(answers.select("genre_name", "avg_cost"), zip(genres, means))


def registration(call_id, title, studio="acme"):
    names = {"studio_name": studio, "genre_name": "DRAMA ", "actor_name": "ann"}
    film = {
        "title": title,
        "cost": 30,
        "release_year": 2018,
        "birth_text": str(BIRTH_DATE),
    }
    return call(call_id, "register_film", **names, **film)


CATALOGUE = {
    "film": [(1, "Dawn", 11, 2018, 1, 1, 4)],
    "actor": [(1, "Ann", BIRTH_DATE)],
    "lookup_entry": [(1, "genre", "Drama"), (1, "studio", "Acme")],
}


def test_a_new_name_is_stored_as_its_first_call_spelled_it(spark, tmp_path, root):
    calls = [
        registration(1, "One", "New Co"),
        registration(2, "TWO ", "NEW CO"),
        registration(3, "two"),
    ]
    calls += [
        call(n, "add_drink", drink_name=name, menu_id=n)
        for n, name in [(5, "ale "), (4, "aLe")]
    ]
    data = write_tables(tmp_path, routine_call=calls, **CATALOGUE)
    register_films_by_budget(
        spark, data, root, collation=CASE_INSENSITIVE_COLLATION, rate_and_log=True
    )
    add_drinks_to_menus(spark, data, root, collation=CASE_INSENSITIVE_COLLATION)
    table = Warehouse(spark, data, root).table
    assert_same_rows(table("studio"), [(1, "Acme"), (2, "New Co")])
    assert_same_rows(table("drink").select("drink_id", "drink_name"), [(1, "aLe")])
    new_films = (
        table("film").filter("film_id > 1").select("title", "studio_id", "popularity")
    )
    assert_same_rows(new_films, [("One", 2, 1), ("TWO ", 2, 1)])
    assert_same_rows(
        table("cost_log").select("film_id", "cause"),
        [(n, "registration") for n in (2, 3)],
    )


def test_each_film_call_sees_the_registrations_before_it(spark, tmp_path, root):
    names = {"genre_name": "drama", "studio_name": "ACME", "actor_name": "ANN "}
    calls = [call(n, "avg_cost", **names) for n in (1, 3)] + [
        call(5, "actor_films", **names)
    ]
    calls += [registration(2, "Dusk "), registration(4, "dusk")]
    # The cast row and the screening are those of films that are gone.
    orphans = {"film_cast": [(1, 2)], "screening": [(1, 3, 1)]}
    for delivered in (4, 5, 5):
        open_calls = [row for row in calls if row["call_id"] <= delivered]
        data = write_tables(
            tmp_path / str(delivered), routine_call=open_calls, **orphans, **CATALOGUE
        )
        answers = serve_film_calls(spark, data, root, quota=1, run_at=NOON).drop(
            "call_type"
        )
    expected = [
        (1, 0, 1, 11),
        (2, 0, None, None),
        (3, 0, 2, 20),
        (4, 4, None, None),
        (5, None, 1, 30),
    ]
    assert_same_rows(answers, expected)
    table = Warehouse(spark, data, root).table
    assert_same_rows(
        table("film"), [*CATALOGUE["film"], (4, "Dusk ", 30, 2018, 1, 1, 1)]
    )
    assert_same_rows(table("film_cast"), [(1, 2), (1, 4)])
    logged = (1, None, 4, "Dusk ", NOON, "cost_increase", 30, 30, 1, "registration", 1)
    assert_same_rows(table("cost_log"), [logged])


@pytest.fixture
def namesakes(tmp_path):
    return write_tables(
        tmp_path,
        lookup_entry=[
            *[(1, "studio", "Acme"), (2, "studio", "ACME "), (3, "studio", " Acme")],
            *[
                (1, "drink", "Tea", None, "kept"),
                (2, "drink", "tea"),
                (3, "drink", "TEA"),
            ],
        ],
        film=[(1, "Dawn", 5, 2000, 2, 2, 9), (2, "Dusk", 5, 2000, 3)],
        actor=[(1, "Ann", BIRTH_DATE), (2, "ann", BIRTH_DATE), (3, "Ann"), (4, "Ann")],
        film_cast=[(1, 1), (2, 1), (2, 2), (2, 2), (1, None), (2, None)],
        menu_entry=[(7, "drink", 2, 20), (7, "drink", 3, 30), (7, "dish", 2, 40)],
    )


def test_merging_namesakes_repoints_their_references_once(spark, namesakes, root):
    report = [
        ("studio", 2, 1, 1, 0),
        ("drink", 2, 1, 1, 0),
        ("drink", 3, 1, 1, 1),
        ("actor", 2, 1, 4, 1),
    ]
    for _ in range(2):
        assert_same_rows(merge_duplicate_names(spark, namesakes, root), report)
    table = Warehouse(spark, namesakes, root).table
    assert_same_rows(table("studio"), [(1, "Acme"), (3, " Acme")])
    assert_same_rows(table("drink"), [(1, "Tea", "kept", None)])
    assert_same_rows(table("actor").select("actor_id"), [(1,), (3,), (4,)])
    assert_same_rows(
        table("film")["studio_id", "genre_id", "popularity"],
        [(1, 2, 9), (3, None, None)],
    )
    assert_same_rows(table("film_cast"), [(1, 1), (1, 2), (1, 2), (1, None), (1, None)])
    assert_same_rows(
        table("menu_entry").drop("units"), [(7, "drink", 1, 20), (7, "dish", 2, 40)]
    )
    assert_same_rows(table("dropped_menu_entry"), [(7, "drink", 3, 30, None, 1)])
    assert_same_rows(table("dropped_film_cast"), [(2, 1, 1)])
    assert_same_rows(table("merged_studio"), [(2, "ACME ", 1, 1, 0)])


def test_a_reference_that_is_left_behind_stops_the_merge(
    spark, namesakes, root, monkeypatch
):
    monkeypatch.setattr(Release, "upsert", lambda *_: None)
    with pytest.raises(ConstraintError, match="merged away"):
        merge_duplicate_names(spark, namesakes, root)
    assert not Warehouse(spark, namesakes, root).stored
