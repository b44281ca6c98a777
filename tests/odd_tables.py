"""Generate small extracts that cover edge cases and data quality problems.

All data, including names and passwords, is synthetic. Values are sampled from small pools to force
collisions. The extracts contain ties, duplicate names, duplicate rows, orphaned foreign keys,
unknown operations and nulls wherever the schemas allow them.
"""

from __future__ import annotations

import datetime as dt
import random

GENRES = ["Drama", "drama", "Drama ", " Drama", "Farce", "Café", "Café", ""]
STUDIOS = [
    "Orvanthe Pictures",
    "Kelduvar Films",
    "Twin",
    "Twin",
    "Nobody's Films",
    "s" * 31,
]
DRINKS = [
    "Tea",
    "tea",
    "Twin",
    "Twin",
    "Triplet",
    "Triplet",
    "Triplet",
    "Cola",
    "d" * 31,
    "",
]
NEW_DRINKS = ["Ale", "Kvass", "Mead", "Tea "]
RESTAURANTS = ["Chain", "Chain", "Chain", "Inn", "inn  ", "Grill", "Diner", "r" * 51]
ACTORS = ["Velmora Quindrax", "Tarvok Ulmenrith", "Éva", "éva ", "\U0001f3ac" * 51]
COSTS = [
    -3_000_000,
    -30,
    -7,
    0,
    19,
    20,
    20,
    900,
    57_999,
    69_999,
    70_000,
    80_000,
    2_600_000,
]
INVALID_DATES = [
    "",
    "1990-02-30",
    "0000-01-01",
    "1990-01-01\n",
    "1990-1-1",
    "١990-01-01",
]
DAYS = [
    dt.date(2016, 12, 31),
    dt.date(2017, 1, 1),
    dt.date(2017, 1, 2),
    dt.date(2018, 11, 4),
    dt.date(2018, 12, 21),
    dt.date(2018, 12, 22),
]
OPERATIONS = ["insert"] * 3 + ["update"] * 4 + ["delete"] * 3 + ["UPDATE"]
BIG_ID = 5_000_000_000


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, values, null_rate: float = 0.06):
        return (
            None
            if self.random.random() < null_rate
            else self.random.choice(list(values))
        )

    def hot(self, hot_key, values, null_rate: float = 0.06):
        """Simulate skew: return ``hot_key`` with probability 1/3, otherwise sample as usual."""
        return hot_key if self.random.random() < 1 / 3 else self.pick(values, null_rate)

    def moment(self, days) -> dt.datetime:
        times = [dt.time(), dt.time(12), dt.time(23, 59, 59, 999_999)]
        return dt.datetime.combine(self.pick(days, 0), self.pick(times, 0))

    def delivered(self, rows: list) -> list:
        """Return the rows in random order, with 10% of them duplicated."""
        rows = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def film_values(self) -> dict:
        return {
            "title": self.pick(["Dawn", "Dusk", "dusk", "", "t" * 50, "t" * 51]),
            "cost": self.pick(COSTS, 0.1),
            "release_year": self.pick([0, 2016, 2017, 2018, 2018]),
            "studio_id": self.hot(1, range(1, 9), 0.15),
            "genre_id": self.hot(1, range(1, 12)),
        }

    def films(self) -> dict[str, list]:
        pick, pick_skewed = self.pick, self.hot
        films = [
            {"film_id": film_id, **self.film_values(), "popularity": pick(range(-1, 7))}
            for film_id in range(1, 41)
        ]
        # Add two (studio, genre) pairs at the registration quota boundary.
        for start_id, studio, genre, count in ((100, 1, 1, 46), (200, 2, 5, 51)):
            films += [
                (start_id + n, f"Part {n}", 900, 2017, studio, genre, 1)
                for n in range(count)
            ]
        birth_dates = [dt.date(1990, month, 1) for month in range(1, 12)] + [
            dt.date(1, 1, 1)
        ]
        actors = [
            (1, ACTORS[0], birth_dates[0]),
            (2, ACTORS[1], birth_dates[1]),
            (3, ACTORS[1], birth_dates[1]),
        ]
        actors += [
            (n, pick(ACTORS[2:] + [f"Actor {n}"] * 9), pick(birth_dates))
            for n in range(4, 61)
        ]
        cast = [
            (pick_skewed(2, range(2, 56)), pick_skewed(1, range(1, 44)))
            for _ in range(190)
        ]
        cast += [(1, 100), (1, 1), (56, 101), (57, 101), (57, 102), (58, 102)]
        cast += [
            (actor_id, film_id)
            for actor_id in (8, 9, 10)
            for film_id in range(103, 108)
        ]
        changes = [
            {
                "seq": BIG_ID + 7 * n,
                "changed_at": self.moment(DAYS),
                "op": pick(OPERATIONS + ["update"] * 6, 0),
                "film_id": pick_skewed(1, range(20, 50), 0),
                "old_title": pick(["Dawn", "Dusk"]),
                "old_cost": pick(COSTS, 0.1),
                **self.film_values(),
            }
            for n in range(150)
        ]
        return {
            "film": films,
            "actor": actors,
            "film_cast": self.delivered(cast),
            "film_change": self.delivered(changes),
        }

    def screenings(self) -> dict[str, list]:
        pick, pick_skewed = self.pick, self.hot
        cinemas = [pick_skewed(1, [1, 1, 2, 2, 2, 3, 4], 0) for _ in range(150)]
        snapshot = [
            (BIG_ID + n, pick_skewed(1, range(1, 44)), cinemas[n], pick(DAYS))
            for n in range(120)
        ]
        changes = []
        for seq in range(260):
            n = pick(range(150), 0) if seq % 8 else 0
            cinema = cinemas[n] if seq % 11 else pick([1, 2, 5], 0)
            change = (3 * seq - 90, self.moment(DAYS), pick(OPERATIONS, 0), BIG_ID + n)
            changes.append(
                (*change, pick(range(1, 44)), cinema, pick_skewed(DAYS[1], DAYS))
            )
        return {
            "screening": self.delivered(snapshot),
            "screening_change": self.delivered(changes),
        }

    def restaurants(self) -> dict[str, list]:
        pick, pick_skewed = self.pick, self.hot
        lookups = [
            (n, "genre", name) for n, name in enumerate([*GENRES, "drama", None], 1)
        ]
        lookups += [(n, "studio", name) for n, name in enumerate([*STUDIOS, None], 1)]
        lookups += [(n, "menu") for n in (1, 2, 3)]
        lookups += [
            (n, "restaurant", name, menu)
            for n, (name, menu) in enumerate(
                zip(RESTAURANTS, [1, 1, 2, 1, 3, 4, None, 5]), 1
            )
        ]
        lookups += [
            (n, "drink", name, None, pick(["Sweet", "x\n" * 151]), pick([250]))
            for n, name in enumerate([*DRINKS, None], 1)
        ]
        entries = []
        for menu in range(1, 5):
            stock_levels = [6, 9, 14, 30] if menu == 1 else [-1, 0, 3, 5, 8]
            for dish in range(8):
                entries.append(
                    (menu, "dish", dish, pick([-2, 0, 7, 11], 0.04), pick(stock_levels))
                )
            drinks = self.random.sample(range(1, 15), 6)
            entries += [
                (menu, "drink", n, pick(range(-3, 12)), pick([6])) for n in drinks
            ]
        people = [
            {
                "person_id": f"{n:03d}" if n else "0" * 16,
                "person_name": pick(["Ann", "Bo"]),
                "gender": pick(["no", "no", "No", "nő", "ferfi", "ferfi ", ""]),
                "birth_date": pick([dt.date(1992, 12, 31), dt.date(1993, 1, 1)]),
                "is_client": n % 7 != 3,
                "username": pick(["user"] * 9 + ["u" * 51]),
                "password": pick(["made-up-password"] * 9 + ["p" * 51]),
                "phone": pick(["0" * 12] * 9 + ["0" * 13]),
            }
            for n in range(70)
        ]
        owners = [f"{n:03d}" for n in [*range(4, 72), 5, 6]] + [None, "7", "0" * 16]
        carts = [
            (BIG_ID + n, owner, pick_skewed(1, range(1, 10)))
            for n, owner in enumerate(owners)
        ]
        cart_ids = range(BIG_ID, BIG_ID + 75)
        dishes = [*range(8)] * 4 + [9]
        quantities = [0, 1, 1, 1, 2, 2, 3, 5] * 4 + [-1]
        lines = [
            (pick(cart_ids), pick(dishes, 0.01), pick(quantities, 0.01))
            for _ in range(170)
        ]
        return {
            "lookup_entry": lookups,
            "menu_entry": entries,
            "person": people,
            "cart": carts,
            "cart_item": self.delivered(lines + [(BIG_ID, 1, 1)] * 9),
        }

    def book(self) -> dict[str, list]:
        pick, pick_skewed = self.pick, self.hot
        person_ids = ["001", "1", "002", "002 ", *map(str, range(10, 25))]
        headers = [
            (n, pick_skewed("001", person_ids), pick(DAYS), pick([0, 7, 11, -2]))
            for n in range(1, 50)
        ]
        lines = [
            (
                pick(range(1, 56)),
                pick(range(9)),
                pick_skewed(1, range(1, 10)),
                pick([-1, 0, 1, 1, 2]),
            )
            for _ in range(90)
        ]
        movements = [
            (
                n,
                pick(DAYS),
                pick(["sale"] * 6 + ["Sale", "waste"], 0),
                pick([1, 1, 1, 2]),
                dish,
            )
            + (pick([-(quantity or 0)] * 4 + [3]), pick([invoice] * 9 + [60]))
            for n, (invoice, dish, _, quantity) in enumerate(lines)
        ]
        return {
            "booked_invoice": headers,
            "booked_line": self.delivered(lines),
            "stock_movement": self.delivered(movements),
        }

    def arguments(self, call_type: str, actors: list[tuple]) -> dict:
        pick = self.pick
        genre = pick([*GENRES, "Noir", "Epic"])
        studio = pick([*STUDIOS, "Upstart", "Indie"])
        if self.random.random() < 0.4:
            studio, genre = pick(
                [(STUDIOS[0], "Drama")] * 2 + [(STUDIOS[1], "Farce")], 0
            )
        _, actor_name, birth_date = pick(actors[:14], 0)
        birth_text = birth_date.isoformat() if birth_date else None
        return {
            "avg_cost": {"genre_name": genre, "studio_name": studio},
            "actor_films": {"genre_name": genre, "actor_name": actor_name},
            "register_film": {
                "title": pick(["Dawn", *(f"New {n}" for n in range(25))]),
                "cost": pick([-3_000_000, 0, 900, 2_600_000, 2_600_000, 5_000_000]),
                "release_year": pick([-1, 2016, 2017, 2018, 2018, 10_000]),
                "studio_name": studio,
                "genre_name": genre,
                "actor_name": actor_name,
                "birth_text": pick([birth_text] * 40 + INVALID_DATES, 0.02),
            },
            "add_drink": {
                "menu_id": pick(range(1, 7)),
                "drink_name": pick(DRINKS + NEW_DRINKS),
                "description": pick(["Dry", "Cold"]),
                "volume": pick([40, 500]),
                "units": pick([6, 12]),
                "price": pick(range(-3, 12)),
            },
            "raise_drinks": {
                "restaurant_name": pick([*RESTAURANTS, "Nowhere"]),
                "price": pick([*range(12), 40]),
            },
            "delete_drink": {"drink_id": pick(range(1, 14))},
            "checkout": {
                "person_id": pick([f"{n:03d}" for n in range(74)], 0.02),
                "username": pick(["first", "second"]),
                "password": pick(["made-up-secret"]),
                "phone": pick(["0001"]),
                "invoice_date": pick(DAYS[3:]),
            },
        }[call_type]

    def calls(self, actors: list[tuple]) -> list[dict]:
        call_counts = {
            "avg_cost": 30,
            "actor_films": 40,
            "register_film": 150,
            "add_drink": 90,
            "raise_drinks": 50,
            "delete_drink": 9,
            "checkout": 170,
        }
        call_types = [
            call_type for call_type, count in call_counts.items() for _ in range(count)
        ]
        self.random.shuffle(call_types)
        return self.delivered(
            [
                {
                    "call_id": BIG_ID + 5 * n,
                    "called_at": self.moment(DAYS[3:]),
                    "call_type": call_type,
                    **self.arguments(call_type, actors),
                }
                for n, call_type in enumerate(call_types)
            ]
        )


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all extracts deterministically from ``seed``."""
    generator = _EdgeCaseGenerator(seed)
    tables = {**generator.films(), **generator.screenings(), **generator.restaurants()}
    return {
        **tables,
        "routine_call": generator.calls(tables["actor"]),
        **generator.book(),
    }
