"""Sequential, in-memory reference implementations of the jobs that cannot be expressed in SQL.

Each takes the extracts from ``read_tables`` and returns the expected output rows for its job.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from types import SimpleNamespace

OPERATIONS = ("insert", "update", "delete")


def _deduplicate_and_sort(rows, key):
    return [row for _, row in sorted({getattr(row, key): row for row in rows}.items())]


def _get_calls(tables, *call_types):
    return _deduplicate_and_sort(
        (call for call in tables.routine_call if call.call_type in call_types),
        "call_id",
    )


def _get_lookup_entries(tables, kind):
    return [entry for entry in tables.lookup_entry if entry.kind == kind]


def _group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


class CheckoutModel:
    """In-memory model that applies checkout calls to the restaurant tables sequentially."""

    def __init__(self, tables):
        self.clients = {
            person.person_id for person in tables.person if person.is_client
        }
        self.carts = _group_by_key((cart.person_id, cart) for cart in tables.cart)
        self.lines = _group_by_key((line.cart_id, line) for line in tables.cart_item)
        self.menus = {
            entry.entry_id: entry.menu_id
            for entry in _get_lookup_entries(tables, "restaurant")
        }
        dishes = [entry for entry in tables.menu_entry if entry.kind == "dish"]
        self.prices = {(dish.menu_id, dish.item_id): dish.price for dish in dishes}
        self.stock = {(dish.menu_id, dish.item_id): dish.units for dish in dishes}
        self.sold = Counter()
        self.invoices = {}
        self.outcomes = []
        self.shortages = []

    def serve(self, calls):
        seen_person_ids = set()
        for call in calls:
            self.outcomes.append((call, self._check_out(call, seen_person_ids)))
            seen_person_ids.add(call.person_id)
        return self

    def _check_out(self, call, seen_person_ids):
        if call.person_id is None:
            return "invalid"
        if call.person_id in seen_person_ids:
            return "duplicate_request"
        if call.person_id not in self.clients:
            self.clients.add(call.person_id)
            return "registered"
        carts = self.carts[call.person_id]
        if len(carts) != 1:
            return "ambiguous_cart" if carts else "no_cart"
        if carts[0].restaurant_id is None:
            return "no_restaurant"
        menu_id = self.menus.get(carts[0].restaurant_id)
        lines = self.lines[carts[0].cart_id]
        if menu_id is None:
            return "no_menu"
        if any(line.quantity is None or line.quantity < 0 for line in lines):
            return "invalid_quantity"
        if any(self.prices.get((menu_id, line.dish_id)) is None for line in lines):
            return "unpriced"
        requested, out_of_stock = Counter(), set()
        for line in lines:
            dish = menu_id, line.dish_id
            requested[dish] += line.quantity
            if (
                self.stock[dish] is not None
                and self.sold[dish] + requested[dish] > self.stock[dish]
            ):
                out_of_stock.add(dish)
        total = sum(
            quantity * self.prices[dish] for dish, quantity in requested.items()
        )
        if out_of_stock:
            _, max_shortage_dish = min(
                (self.stock[d] - self.sold[d] - requested[d], d) for d in out_of_stock
            )
            self.shortages.append((max_shortage_dish, (call.call_id, total)))
            return "out_of_stock"
        self.sold.update(requested)
        self.invoices[call.call_id] = SimpleNamespace(
            number=len(self.invoices) + 1,
            call=call,
            cart=carts.pop(),
            lines=lines,
            total=total,
        )
        return "invoiced"


def replay_checkouts(tables) -> CheckoutModel:
    return CheckoutModel(tables).serve(_get_calls(tables, "checkout"))


def checkout_carts(tables):
    model = replay_checkouts(tables)
    null_invoice = SimpleNamespace(number=None, total=None)
    for call, outcome in model.outcomes:
        invoice = model.invoices.get(call.call_id, null_invoice)
        yield call.call_id, call.person_id, outcome, invoice.number, invoice.total


def checkout_returning_customers(tables):
    ledger = [*tables.booked_invoice, *tables.booked_line, *tables.stock_movement]
    max_invoice_id = max(
        (row.invoice_id for row in ledger if row.invoice_id is not None), default=0
    )
    model = CheckoutModel(tables)
    for call in _get_calls(tables, "checkout"):
        invoice = model.serve([call]).invoices.get(call.call_id)
        invoice_fields = (
            (max_invoice_id + invoice.number, invoice.total)
            if invoice
            else (None, None)
        )
        yield call.call_id, call.person_id, model.outcomes[-1][1], *invoice_fields


def client_statements(tables):
    invoice_dates = {call.call_id: call.invoice_date for call in tables.routine_call}
    ledger = [
        (i.invoice_id, i.person_id, i.invoice_date, i.total)
        for i in tables.booked_invoice
    ]
    for call_id, person_id, outcome, invoice_id, total in checkout_returning_customers(
        tables
    ):
        if outcome == "invoiced":
            ledger.append((invoice_id, person_id, invoice_dates[call_id], total))
    last_dates, running_totals = {}, Counter()
    for invoice_id, person_id, day, total in sorted(
        ledger, key=lambda i: (not i[2], i[2] or 0, i[0])
    ):
        if person_id is not None:
            gap_days = (
                (day - last_dates[person_id]).days
                if day and person_id in last_dates
                else None
            )
            last_dates[person_id] = day
            running_totals[person_id] += total or 0
            yield invoice_id, person_id, day, total, gap_days, running_totals[person_id]


def checkout_invoice_lines(tables):
    for invoice in replay_checkouts(tables).invoices.values():
        call = invoice.call
        header = (
            invoice.number,
            call.person_id,
            call.invoice_date,
            invoice.cart.restaurant_id,
        )
        for line in [(line.dish_id, line.quantity) for line in invoice.lines] or [
            (None, None)
        ]:
            yield *header, *line, invoice.total


def checkout_stock_levels(tables):
    model = replay_checkouts(tables)
    for dish, stock in model.stock.items():
        yield *dish, stock, model.sold[dish], (
            None if stock is None else stock - model.sold[dish]
        )


def restaurant_daily_revenue(tables):
    invoices = replay_checkouts(tables).invoices.values()
    groups = _group_by_key(
        ((i.cart.restaurant_id, i.call.invoice_date), i) for i in invoices
    )
    for key, daily_invoices in groups.items():
        portions = sum(
            line.quantity for invoice in daily_invoices for line in invoice.lines
        )
        yield *key, len(daily_invoices), portions, sum(
            invoice.total for invoice in daily_invoices
        )


def checkout_lost_sales(tables):
    for dish, carts in _group_by_key(replay_checkouts(tables).shortages).items():
        call_ids, totals = zip(*carts)
        yield *dish, call_ids[0], len(carts), sum(totals)


def stream_checkout(tables):
    for call_id, invoice in replay_checkouts(tables).invoices.items():
        yield invoice.number, call_id, invoice.call.person_id, invoice.cart.cart_id, invoice.total


def checkout_in_daily_runs(tables):
    model = CheckoutModel(tables)
    calls_by_day = _group_by_key(
        (call.called_at.date(), call) for call in _get_calls(tables, "checkout")
    )
    for day, calls in sorted(calls_by_day.items()):
        clients_before = len(model.clients)
        invoices_before = len(model.invoices)
        totals = [invoice.total for invoice in model.serve(calls).invoices.values()][
            invoices_before:
        ]
        open_carts = sum(map(len, model.carts.values()))
        yield day, len(model.clients) - clients_before, len(totals), sum(totals), len(
            model.invoices
        ), open_carts


class DrinkMenuModel:
    """In-memory model that applies calls to drinks and their menu entries sequentially."""

    def __init__(self, tables):
        self.names = {
            entry.entry_id: entry.entry_name
            for entry in _get_lookup_entries(tables, "drink")
        }
        self.bearers = _group_by_key(
            (name, drink_id) for drink_id, name in self.names.items()
        )
        self.menus = {entry.entry_id for entry in _get_lookup_entries(tables, "menu")}
        self.served = _group_by_key(
            (r.entry_name, r.menu_id) for r in _get_lookup_entries(tables, "restaurant")
        )
        self.entries = defaultdict(dict)
        for entry in tables.menu_entry:
            if entry.kind == "drink":
                self.entries[entry.menu_id][entry.item_id] = [entry.price, entry.units]

    def serve(self, calls):
        for call in calls:
            getattr(self, call.call_type)(call)
        return self

    def add_drink(self, call):
        drink_ids = self.bearers[call.drink_name]
        if call.menu_id is None or call.drink_name is None or len(drink_ids) > 1:
            return
        if not drink_ids:
            drink_ids.append(f"created by {call.call_id}")
            self.names[drink_ids[0]] = call.drink_name
        if drink_ids[0] not in self.entries[call.menu_id]:
            self.menus.add(call.menu_id)
            self.entries[call.menu_id][drink_ids[0]] = [call.price, call.units]

    def raise_drinks(self, call):
        if call.restaurant_name is None or call.price is None:
            return
        for menu_id in self.menus.intersection(self.served[call.restaurant_name]):
            for entry in self.entries[menu_id].values():
                if entry[0] is not None and entry[0] < call.price:
                    entry[0] += 1

    def delete_drink(self, call):
        if call.drink_id in self.names:
            self.bearers[self.names.pop(call.drink_id)].remove(call.drink_id)
            for entries in self.entries.values():
                entries.pop(call.drink_id, None)


def raise_drink_prices(tables):
    before = DrinkMenuModel(tables)
    after = DrinkMenuModel(tables).serve(_get_calls(tables, "raise_drinks"))
    for menu_id, entries in before.entries.items():
        for drink_id, (price, _) in entries.items():
            yield menu_id, drink_id, price, after.entries[menu_id][drink_id][0]


def maintain_drink_menus(tables):
    model = DrinkMenuModel(tables).serve(
        _get_calls(tables, "add_drink", "raise_drinks", "delete_drink")
    )
    for menu_id, entries in model.entries.items():
        for drink_id, entry in entries.items():
            yield menu_id, (
                drink_id if isinstance(drink_id, int) else None
            ), model.names.get(drink_id), *entry


def register_films_serial(tables):
    lookup_ids = _group_by_key(
        ((e.kind, e.entry_name), e.entry_id) for e in tables.lookup_entry
    )
    actors = _group_by_key(
        ((actor.actor_name, actor.birth_date.isoformat()), actor.actor_id)
        for actor in tables.actor
        if actor.actor_name is not None and actor.birth_date
    )
    costs = {film.film_id: film.cost or 0 for film in tables.film}
    total_cost_by_actor = Counter()
    for actor_id, film_id in {
        (role.actor_id, role.film_id) for role in tables.film_cast
    }:
        total_cost_by_actor[actor_id] += costs.get(film_id, 0)
    titles = {(film.title, film.release_year) for film in tables.film}
    recent_film_counts = Counter(
        (film.studio_id, film.genre_id)
        for film in tables.film
        if (film.release_year or 0) >= 2017
    )

    def register_film(call):
        if None in (call.title, call.studio_name, call.genre_name):
            return "invalid"
        if call.release_year is not None and (call.title, call.release_year) in titles:
            return "duplicate"
        studios = lookup_ids.get(("studio", call.studio_name), [call.studio_name])
        genres = lookup_ids.get(("genre", call.genre_name), [call.genre_name])
        if len(studios) > 1 or len(genres) > 1:
            return "ambiguous"
        if recent_film_counts[studios[0], genres[0]] > 50:
            return "quota"
        actor_ids = actors[call.actor_name, call.birth_text]
        if len(actor_ids) != 1:
            return "unknown_actor"
        if total_cost_by_actor[actor_ids[0]] >= 5_000_000:
            return "actor_busy"
        titles.add((call.title, call.release_year))
        recent_film_counts[studios[0], genres[0]] += (call.release_year or 0) >= 2017
        total_cost_by_actor[actor_ids[0]] += call.cost or 0
        return "registered"

    return [
        (call.call_id, register_film(call))
        for call in _get_calls(tables, "register_film")
    ]


def replayed_schedule(tables):
    """Replay all screening changes and return their outcomes and the resulting screenings."""
    schedule = {row.screening_id: row for row in tables.screening}
    counts = Counter((row.cinema_id, row.screening_date) for row in schedule.values())
    outcomes = []
    for change in _deduplicate_and_sort(
        (c for c in tables.screening_change if c.op in OPERATIONS), "seq"
    ):
        key = change.screening_id
        target = schedule.get(key) if change.op == "delete" else change
        if target is None:
            outcome, count = "not_found", None
        else:
            count = (
                counts[target.cinema_id, target.screening_date]
                if target.screening_date
                else 0
            )
            if change.op == "delete":
                outcome = "last_of_day" if count < 2 else "applied"
            else:
                outcome = "day_full" if count >= 10 else "applied"
        if outcome == "applied":
            if key in schedule:
                counts[schedule[key].cinema_id, schedule.pop(key).screening_date] -= 1
            if change.op != "delete":
                schedule[key] = change
                counts[change.cinema_id, change.screening_date] += 1
        outcomes.append((change.seq, change.screening_id, outcome, count))
    return outcomes, list(schedule.values())


def replay_screening_changes(tables):
    return replayed_schedule(tables)[0]


def guarded_changes_rerate_audit(tables):
    applied_seqs = {
        seq
        for seq, _, outcome, _ in replayed_schedule(tables)[0]
        if outcome == "applied"
    }
    film_ids = {row.screening_id: row.film_id for row in tables.screening}
    counts = Counter(film_ids.values())
    tiers = {film.film_id: film.popularity for film in tables.film}
    log_id = 0
    for change in _deduplicate_and_sort(
        (c for c in tables.screening_change if c.seq in applied_seqs), "seq"
    ):
        old_id = film_ids.get(change.screening_id)
        new_id = None if change.op == "delete" else change.film_id
        film_ids[change.screening_id] = new_id
        counts[old_id] -= 1
        counts[new_id] += 1
        for film in sorted({old_id, new_id} & tiers.keys()):
            old_tier, tiers[film] = (
                tiers[film],
                (1, 1, 1, 2, 3, 3, 4, 5)[min(counts[film], 7)],
            )
            log_id += 1
            yield log_id, change.seq, film, counts[film], old_tier, tiers[film]


def _truncated_mean(total, count):
    return int(Fraction(total, count)) if count else None


def replay_film_audit(tables):
    """Replay the change feed, cost increase and purge; return the audit log and resulting films."""
    films = {film.film_id: SimpleNamespace(**vars(film)) for film in tables.film}
    screenings = _deduplicate_and_sort(tables.screening, "screening_id")
    counts = Counter(row.film_id for row in screenings)
    audit_log = []
    entries_by_film = defaultdict(list)

    def update_film(film, cause, **values):
        entry = SimpleNamespace(cause=cause, title=film.title, old_cost=film.cost)
        vars(film).update(values)
        vars(entry).update(
            film_id=film.film_id, new_cost=film.cost, popularity=film.popularity
        )
        audit_log.append(entry)
        entries_by_film[film.film_id].append(entry)

    def update_popularity(film, cause):
        update_film(
            film,
            cause,
            popularity=(1, 1, 1, 2, 3, 3, 4, 5)[min(counts[film.film_id], 7)],
        )

    for change in _deduplicate_and_sort(tables.film_change, "seq"):
        columns = ("film_id", "title", "cost", "release_year", "studio_id", "genre_id")
        values, film = {name: getattr(change, name) for name in columns}, films.get(
            change.film_id
        )
        if change.op == "insert" and not film:
            films[change.film_id] = SimpleNamespace(**values)
            update_popularity(films[change.film_id], "insert")
        elif change.op == "update" and film:
            update_film(film, "update", **values)
        elif change.op == "delete" and films.pop(change.film_id, None):
            for entry in entries_by_film.pop(change.film_id, ()):
                entry.film_id = None
    roles = {(role.film_id, role.actor_id) for role in tables.film_cast}
    cast_sizes = Counter(film_id for film_id, actor_id in roles if actor_id is not None)
    for film_id, film in sorted(films.items()):
        if cast_sizes[film_id] > 3:
            update_film(
                film, "raise", cost=film.cost and _truncated_mean(film.cost * 105, 100)
            )
    affected_film_ids = [
        row.film_id
        for row in screenings
        if row.screening_date and row.screening_date.year < 2017
    ]
    counts.subtract(affected_film_ids)
    for film_id in sorted(films.keys() & affected_film_ids):
        update_popularity(films[film_id], "purge")
    return audit_log, list(films.values())


def audit_all_film_writes(tables):
    for log_id, row in enumerate(replay_film_audit(tables)[0], start=1):
        yield log_id, row.cause, row.film_id, row.old_cost, row.new_cost, row.popularity


def serve_film_calls(tables):
    def normalize(name):
        return object() if name is None else name.lower().rstrip(" ")

    def index_film(film, actor_ids):
        by_studio_genre[film.studio_id, film.genre_id].append(film)
        for actor_id in actor_ids:
            by_actor_genre[actor_id, film.genre_id].append(film)
        if film.release_year is not None:
            titles.add((normalize(film.title), film.release_year))

    lookup_ids = _group_by_key(
        ((e.kind, normalize(e.entry_name)), e.entry_id) for e in tables.lookup_entry
    )
    actors_by_name = _group_by_key(
        (normalize(actor.actor_name), actor) for actor in tables.actor
    )
    casts = _group_by_key((role.film_id, role.actor_id) for role in tables.film_cast)
    by_studio_genre = defaultdict(list)
    by_actor_genre = defaultdict(list)
    titles = set()
    for film in tables.film:
        index_film(film, casts[film.film_id])
    for call in _get_calls(tables, "register_film", "avg_cost", "actor_films"):
        studios, genres = (
            lookup_ids["studio", normalize(call.studio_name)],
            lookup_ids["genre", normalize(call.genre_name)],
        )
        actors = actors_by_name[normalize(call.actor_name)]
        films = [
            film
            for studio in studios
            for genre in genres
            for film in by_studio_genre[studio, genre]
        ]
        if call.call_type == "register_film":
            lead_actor_ids = [
                a.actor_id
                for a in actors
                if a.birth_date and str(a.birth_date) == call.birth_text
            ]
            return_code = None
            if (normalize(call.title), call.release_year) in titles:
                return_code = 4
            elif sum(film.release_year is not None for film in films) < 50:
                return_code = 3
            elif (
                call.title is not None
                and len(studios) == len(genres) == len(lead_actor_ids) == 1
            ):
                return_code = 0
                index_film(
                    SimpleNamespace(
                        **vars(call), studio_id=studios[0], genre_id=genres[0]
                    ),
                    lead_actor_ids,
                )
            yield call.call_id, call.call_type, return_code, None, None
            continue
        if call.call_type == "actor_films":
            films = [
                film
                for a in actors
                for genre in genres
                for film in by_actor_genre[a.actor_id, genre]
            ]
        elif len({film.studio_id for film in films}) > 1:
            films = []
        costs = [film.cost for film in films if film.cost is not None]
        return_code = (0 if costs else -2) if call.call_type == "avg_cost" else None
        yield call.call_id, call.call_type, return_code, len(films), _truncated_mean(
            sum(costs), len(costs)
        )


def stream_daily_capacity(tables):
    screenings = _deduplicate_and_sort(tables.screening, "screening_id")
    counts = Counter(
        (row.cinema_id, row.screening_date) for row in screenings if row.screening_date
    )
    for change in _deduplicate_and_sort(tables.screening_change, "seq"):
        if change.op in ("insert", "delete"):
            cinema_day = change.cinema_id, change.screening_date
            accepted = (
                counts[cinema_day] < 10
                if change.op == "insert"
                else counts[cinema_day] >= 2
            )
            if accepted and change.screening_date:
                counts[cinema_day] += 1 if change.op == "insert" else -1
            yield change.seq, change.op, *cinema_day, accepted, counts[cinema_day]


class _ActorGraph:
    def __init__(self, tables):
        actor_ids = {actor.actor_id for actor in tables.actor}
        film_ids = {film.film_id for film in tables.film}
        roles = [
            r
            for r in tables.film_cast
            if r.actor_id in actor_ids and r.film_id in film_ids
        ]
        self.films = _group_by_key((role.actor_id, role.film_id) for role in roles)
        self.casts = _group_by_key((role.film_id, role.actor_id) for role in roles)

    def distances(self, source_ids):
        hops = dict.fromkeys(source_ids, 0)
        queue = list(source_ids)
        for actor_id in queue:
            for film_id in self.films[actor_id]:
                for neighbor_id in self.casts.pop(film_id, ()):
                    if neighbor_id not in hops:
                        hops[neighbor_id] = hops[actor_id] + 1
                        queue.append(neighbor_id)
        return hops


def actor_separation(tables):
    source_ids = [
        actor.actor_id
        for actor in tables.actor
        if actor.actor_name == "Velmora Quindrax"
    ]
    hops = _ActorGraph(tables).distances(source_ids)
    return [(actor.actor_id, hops.get(actor.actor_id)) for actor in tables.actor]


def actor_circles(tables):
    graph, visited = _ActorGraph(tables), set()
    for min_actor_id in sorted(actor.actor_id for actor in tables.actor):
        if min_actor_id not in visited:
            component = graph.distances([min_actor_id])
            visited.update(component)
            yield from ((actor, min_actor_id, len(component)) for actor in component)
