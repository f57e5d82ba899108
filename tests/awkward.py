"""Small input tables full of edge cases: ties, duplicates, skewed keys, long arrays and malformed JSON.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
import random
from datetime import date, datetime, timedelta

SKILLS = [f"s{number}" for number in range(14)]
TOWNS = [f"0{number}" for number in range(9)]
TITLES = ["Data Engineer (H/F)", "engineer, DATA", "Chef de projet data"]
TITLES += ["C++ / .NET", "big_data R&D", "dataé", "", None]
PHRASES = [
    "big data",
    "Big  Data",
    "database",
    "c++17",
    "c++",
    "asp.net",
    "(.net)",
    "r",
]
PHRASES += ["ÉTÉ", "𝒳data", "🚀data", "a ++ b"]
TERMS = [
    "data",
    "Data",
    "big data",
    "c++",
    ".net",
    "r&d",
    "R",
    "été",
    "++",
    "",
    "s1",
    "chef de projet",
    "never",
]

EDGE_CASE_VALUES = [
    None,
    {},
    [],
    "",
    "{}",
    ' é "{}" \\   🚀\n',
    0,
    -3,
    7,
    "7",
    2.0,
    True,
    2**53 + 1,
    {"a": [{}, {"b": {}}]},
]
MALFORMED_TEXTS = ["", " \t", "<html>", '{"id": "cut']
MALFORMED_TEXTS += [
    '{"id":"a"} x',
    '{"id":"a"}{"id":"b"}',
    "{'id':'a'}",
    '{"id":"a"},1',
]

# One search spans more than one block of pages, with a page missing from its second block.
DEEP_SEARCH_PAGES = 1100
DEEP_SEARCH_GAP = 1060


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    searches = [_random_search(rng, search_id) for search_id in range(-3, 140)]
    deep_search = {
        "search_id": 1000,
        "source": "paged",
        "keyword": "deep",
        "run_at": datetime(2024, 1, 16),
    }
    return {
        "searches": [*searches, deep_search],
        "responses": _random_responses(
            rng, [*searches, _random_search(rng, 999)], deep_search
        ),
        "raw_lines": [
            _random_raw_line(rng, line_id)
            for line_id in rng.sample(range(-50, 900), 400)
        ],
        "offers": _versions(rng),
        "employers": [
            {
                "employer_id": employer_id,
                "employer_name": rng.choice(["A", None]),
                "sector": rng.choice(["x", "y", None]),
            }
            for employer_id in range(-1, 30)
        ],
        "seekers": [_random_seeker(rng, seeker_id) for seeker_id in range(60)],
        "towns": [_random_town(rng, code) for code in [*TOWNS[:-1], "unknown"]],
        "watch_terms": [{"term": term} for term in TERMS],
        "closures": [_random_closure(rng, closure_id) for closure_id in range(700)],
        "retry_responses": [
            _call(rng, search, page_no) | {"retry_id": rng.getrandbits(60)}
            for search in searches
            for page_no in rng.choices(range(4), k=6)
        ],
        "publications": [
            _random_publication(rng, publication_id) for publication_id in range(-5, 25)
        ],
        "publication_lines": [
            {
                "line_id": line_id,
                "publication_id": _sample_with_edge_cases(
                    rng, rng.randrange(-3, 27), 7
                ),
                "payload": payload,
            }
            for line_id, payload in enumerate(
                rng.choices([*MALFORMED_TEXTS, "é🚀", "\N{BYTE ORDER MARK}{}"], k=150)
            )
        ],
    }


def _random_publication(rng: random.Random, publication_id: int) -> dict:
    """Generate a publication, with timestamps chosen to produce ties and straddle the one-week retention cutoff."""
    timestamps = [
        datetime(2024, 2, 26, 12) + timedelta(microseconds=offset)
        for offset in (-(10**11), -1, 0, 1, 10**12)
    ]
    partition = {
        "source": rng.choice(["range", "paged"]),
        "dt": date(2024, 2, rng.choice([1, 1, 2, 3, 4, 5])),
    }
    write_times = dict.fromkeys(("started_at", "written_at"), rng.choice(timestamps))
    return (
        {
            "publication_id": publication_id,
            "published_at": rng.choice([*timestamps, None, None]),
        }
        | partition
        | write_times
    )


def _sample_with_edge_cases(rng: random.Random, typical_value, *edge_cases):
    return typical_value if rng.random() < 0.85 else rng.choice(edge_cases)


def _random_search(rng: random.Random, search_id: int) -> dict:
    day = datetime(2024, 1, 13) + timedelta(
        days=rng.choice([0, 1, 3, 3, 3, 19, 20, 22])
    )
    return {
        "search_id": search_id,
        "source": rng.choice(["range", "paged"]),
        "keyword": rng.choice(["data", "data", "Data", "r&d 100% é+~*", "z", "é"]),
        "run_at": day
        + rng.choice(
            [timedelta(0), timedelta(hours=6), timedelta(days=1, microseconds=-1)]
        ),
    }


def _random_json_offer(rng: random.Random):
    def fuzz(value):
        return _sample_with_edge_cases(rng, value, *EDGE_CASE_VALUES)

    timestamps = ["2024-01-15T23:59:59Z", "2024-03-10T02:30:00Z"]
    timestamps += ["2024-02-30T00:00:00Z", "2024-01-15 08:00:00", "2024-1-15T8:0:0Z"]
    offer = {
        "id": fuzz(
            rng.choice(["hot", f"o{rng.randrange(60)}", f"O{rng.randrange(5)}"])
        ),
        "intitule": fuzz(" Titre "),
        "name": fuzz(rng.choice(["Name", "  "])),
        "dateCreation": fuzz(rng.choice(timestamps)),
        "published_at_timestamp": fuzz(
            rng.choice([1705276799, 1705276800, 1705363199, 1705276800000, 2**63 + 1])
        ),
        "lieu": fuzz({"ville": fuzz("Ville"), "code": fuzz("01")}),
        "entreprise": fuzz({"nom": fuzz("Firme")}),
        "organization": fuzz({"name": fuzz("Firm")}),
        "contrat": fuzz(" cdi"),
        "postes": fuzz(rng.choice([1, "02", "1234567890", "3\n", "٣"])),
        "competences": fuzz(
            [fuzz({"libelle": fuzz("sql")}) for _ in range(rng.randrange(4))]
        ),
        "offices": fuzz(
            [
                fuzz(
                    {"country_code": fuzz(rng.choice(["FR", "fr", "DE"])), "city": "C"}
                )
                for _ in range(2)
            ]
        ),
        "salaire": fuzz({"libelle": fuzz(_random_salary_label(rng))}),
        "salary": fuzz({"min": fuzz(rng.choice([1, 2.5, 1e30]))}),
        "workplace": fuzz({"remote": fuzz("full")}),
        "remote": fuzz("no"),
        "ID": fuzz("other"),
        "a.b": rng.choice(EDGE_CASE_VALUES),
    }
    fields = [item for item in offer.items() if rng.random() < 0.9]
    return _sample_with_edge_cases(
        rng,
        dict(rng.sample(fields, len(fields))),
        *EDGE_CASE_VALUES,
        '{"id":"inside a string"}',
        "null",
    )


def _random_salary_label(rng: random.Random) -> str:
    period = rng.choice(["Annuel", " MENSUEL ", "horaire", "Hebdo"])
    suffix = rng.choice(["", " ", " sur 13 mois", " sur 0 mois", " sur 100 mois", "\n"])
    return f"{period} de {rng.choice(['2537,50', '12.5', '3,'])}{rng.choice(['', ' À 20', ' à 4000'])} euros{suffix}"


def _random_responses(
    rng: random.Random, searches: list[dict], deep_search: dict
) -> list[dict]:
    responses = [
        _call(rng, search, page_no)
        for search in searches
        for page_no in range(rng.choice([0, 1, 2, 3, 4, 4]))
        for _ in range(_sample_with_edge_cases(rng, 1, 0, 2, 3))
    ]
    for page_no in set(range(DEEP_SEARCH_PAGES)) - {DEEP_SEARCH_GAP}:
        body = json.dumps(
            {
                "results": [
                    {"hits": [{"id": f"d{page_no}"}], "nbPages": DEEP_SEARCH_PAGES}
                ]
            }
        )
        responses.append(
            _call(rng, deep_search, page_no)
            | {"status": 200, "body": body, "fetched_at": datetime(2024, 1, 16)}
        )
    rng.shuffle(responses)
    responses = [
        response | {"response_id": response_id}
        for response_id, response in enumerate(responses, start=-5)
    ]
    return responses + rng.choices(responses, k=200)


def _call(rng: random.Random, search: dict, page_no: int) -> dict:
    offers = [_random_json_offer(rng) for _ in range(rng.randint(1, 4))]
    offers = _sample_with_edge_cases(rng, offers, [], None, {"id": "x"}, '[{"id":"x"}]')
    counts = {
        "nbHits": _sample_with_edge_cases(rng, rng.randrange(8), None, "4"),
        "nbPages": _sample_with_edge_cases(rng, rng.randint(-1, 4), None, "2", 2.0),
    }
    extra_results = _sample_with_edge_cases(
        rng, [], [5], [{"hits": [{"id": "ignored"}]}], [{"hits": "x"}]
    )
    paged_body = {
        "results": _sample_with_edge_cases(
            rng,
            [{"hits": offers} | counts, *extra_results],
            [],
            [None],
            [[]],
            {"hits": offers},
        )
    }
    body = json.dumps(
        paged_body if search["source"] == "paged" else {"resultats": offers},
        indent=rng.choice([None, 1]),
    )
    content_ranges = [
        "offres 0-2/3",
        "0-149/151",
        "x 2900-3049/9000 1-2/3",
        "3001-3002/9000",
        "0-0/0",
    ]
    fetched_at = datetime(2024, 3, 10, 1, 50) + timedelta(
        minutes=rng.randrange(40), days=rng.randrange(2)
    )
    is_outage = 0 <= fetched_at.minute < 10 and rng.random() < 0.7
    return {
        "search_id": search["search_id"],
        "source": search["source"],
        "page_no": page_no,
        "fetched_at": fetched_at,
        "elapsed_ms": _sample_with_edge_cases(rng, rng.randrange(30), None),
        "status": (
            rng.choice([None, 400, 429, 503])
            if is_outage
            else _sample_with_edge_cases(rng, 200, 204, 206, 304)
        ),
        "content_range": _sample_with_edge_cases(
            rng, rng.choice(content_ranges), None, "", "offres */7"
        ),
        "body": _sample_with_edge_cases(
            rng,
            body,
            None,
            "[]",
            "{}",
            "null",
            body[:-1],
            f"{body}]",
            f" {body}\n",
            *MALFORMED_TEXTS[:3],
        ),
    }


def _random_raw_line(rng: random.Random, line_id: int) -> dict:
    line = json.dumps(_random_json_offer(rng), ensure_ascii=rng.random() < 0.5)
    return {
        "line_id": line_id,
        "source": rng.choice(["range", "paged"]),
        "dt": date(2024, 1, 1)
        + timedelta(
            days=rng.choices([-7, 0, 1, 7, 14, 21, 22], [9, 9, 1, 2, 40, 9, 1])[0]
        ),
        "payload": _sample_with_edge_cases(
            rng, line, '{"id": "copy", "a": { \t}}', *MALFORMED_TEXTS
        ),
    }


def _random_skills(rng: random.Random) -> list | None:
    pool, size = (
        (SKILLS[:6], rng.randint(1, 5))
        if rng.random() < 0.7
        else (SKILLS, rng.randint(6, 14))
    )
    skills = rng.sample(pool, size)
    return _sample_with_edge_cases(
        rng, skills, None, [], [None, ""], [" S1", "s1", None, *skills]
    )


def _versions(rng: random.Random) -> list[dict]:
    versions = [_random_version(rng, record_id) for record_id in range(-9, 900)]
    return versions + rng.choices(versions, k=60)


def _random_version(rng: random.Random, record_id: int) -> dict:
    offset = rng.choice(
        [
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(microseconds=-1),
            timedelta(days=3),
        ]
    )
    updated_at = datetime(2024, 3, 10, 2) - timedelta(hours=rng.randrange(12) * 100)
    towns = rng.choices([*TOWNS, None], k=rng.choice([1, 1, 1, 2, 3, 14]))
    offices = [
        _sample_with_edge_cases(
            rng,
            {
                "country_code": _sample_with_edge_cases(rng, "FR", "fr", None),
                "town_code": town,
            },
            None,
        )
        for town in towns
    ]
    return {
        "record_id": record_id,
        "offer_id": rng.choice([7, rng.randrange(-20, 700), rng.randrange(-20, 700)]),
        "source": rng.choice(["range", "paged"]),
        "updated_at": updated_at,
        "received_at": updated_at
        + timedelta(days=rng.randint(-3, 40), hours=4)
        + offset,
        "created_at": _sample_with_edge_cases(
            rng,
            datetime(2024, 1, 15) + timedelta(weeks=rng.randint(-3, 8)) + offset,
            None,
        ),
        "published_at_timestamp": rng.choice(
            [None, 0, 1705276799, 1705276800, 1705363199, 1705276800000]
        ),
        "title": _sample_with_edge_cases(rng, rng.choice(TITLES[:3]), *TITLES),
        "description": _sample_with_edge_cases(
            rng,
            rng.choice([" ", "\r\n", "-", ""]).join(rng.choices(PHRASES, k=3)),
            None,
        ),
        "employer_id": _sample_with_edge_cases(
            rng, rng.choice([1, 1, 2, rng.randrange(-1, 40)]), None
        ),
        "offices": _sample_with_edge_cases(rng, offices, None, []),
        "contract_type": _sample_with_edge_cases(
            rng, "CDI", " cdi", "", " ", "x", None
        ),
        "remote": rng.choice(["no", " Full", "", None]),
        "experience_years": rng.choice([None, 0, 3, 2**31 - 1]),
        "salary_min": rng.choice([None, 0.0, -1.0, float(rng.randrange(50))]),
        "salary_max": rng.choice([None, 0.0, rng.random() * 50]),
        "salary_period": rng.choice(["year", "month", "hour", "Year", None]),
        "skills": _random_skills(rng),
        "occupation_code": rng.choice(["M1", "M2", None]),
    }


def _random_closure(rng: random.Random, closure_id: int) -> dict:
    closed_at = _sample_with_edge_cases(
        rng, datetime(2024, 3, 10, 2) - timedelta(hours=rng.randrange(8) * 100), None
    )
    return {
        "closure_id": closure_id,
        "offer_id": _sample_with_edge_cases(rng, rng.randrange(-20, 700), 7),
        "closed_at": closed_at,
    }


def _random_seeker(rng: random.Random, seeker_id: int) -> dict:
    return {
        "seeker_id": seeker_id,
        "wish": rng.choice(
            [
                None,
                "",
                "?",
                "data",
                "DATA data",
                "big data",
                "c été",
                "data never",
                "r data engineer",
            ]
        ),
        "skills": _random_skills(rng),
        "town_code": rng.choice([*TOWNS, None]),
        "radius_km": rng.choice([None, 0, -5, 40, 100, 2**31 - 1]),
    }


def _random_town(rng: random.Random, code: str) -> dict:
    return {
        "town_code": code,
        "town_name": "Town",
        "region_name": rng.choice(["North", "unknown", None]),
        "country_code": rng.choice(["FR", "BE"]),
        "latitude": _sample_with_edge_cases(rng, 60 + rng.random() / 2, None),
        # Place towns on both sides of the antimeridian.
        "longitude": rng.choice([-1, 1]) * (180 - rng.random() / 2),
    }
