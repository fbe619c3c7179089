"""Builders for small test portfolios. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plumbline import schemas
from plumbline.sources import workbooks

MONDAY = datetime(2024, 3, 4)
# Default project for single-project audits.
AUDITED_NAME = "Квартал Раюнбэ-0"
KIND, NORTH, EAST, HEIGHT, ANGLE, NAME, ELEVATION, VIEW_NAME, CROP = range(-1, -10, -1)
WORKSET, IN_PLACE = -1002053, 5
BUILT_IN_NAMES = {
    KIND: "Kind",
    NORTH: "С/Ю",
    EAST: "В/З",
    HEIGHT: "Отм",
    ANGLE: "Угол от истинного севера",
    NAME: "Имя",
    ELEVATION: "Фасад",
    VIEW_NAME: "Имя вида",
    CROP: "Границы 3D вида",
    WORKSET: "Рабочий набор",
    IN_PLACE: "InPlace",
}
BASE_POINT = "Базовая точка проекта"
LEVEL = "Уровень"
DOORS, LINKS = 1, 2
APPROVED = "Разрешено"
OUTDATED = "Устарело"
ARCHIVED = "Архив"
FORBIDDEN = "Запрещено"
DRAFT = "Редактируется"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
ABSENT = object()


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in schemas.COLUMNS[table].items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def to_value_columns(value: object) -> dict:
    """Map a Python value to its type tag and typed value column. Dicts pass through unchanged."""
    if isinstance(value, dict):
        return value
    if isinstance(value, float):
        return {"value_type": 2, "value_double": value}
    if isinstance(value, int):
        return {"value_type": 1, "value_int": value}
    return {"value_type": 0, "value_str": value}


class Portfolio:
    """Builder that stores input tables as lists of dicts, with helpers for adding model content."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = {table: [] for table in schemas.COLUMNS}

    def add(self, table: str, *values: object, **named_values: object) -> None:
        self.tables[table].append(
            dict(zip(schemas.COLUMNS[table], values, strict=False), **named_values)
        )

    def find(self, table: str, **match: object) -> list[dict]:
        matching_rows = [
            row for row in self.tables[table] if match.items() <= row.items()
        ]
        assert matching_rows, f"no row of {table} has {match}"
        return matching_rows

    def change(self, table: str, updates: dict, **match: object) -> None:
        for row in self.find(table, **match):
            row.update(updates)

    def remove(self, table: str, **match: object) -> None:
        for row in self.find(table, **match):
            self.tables[table].remove(row)

    def values(self, file_id: int, element_id: int, values: dict[int, object]) -> None:
        for parameter_id, value in values.items():
            if value is not ABSENT:
                self.add(
                    "instance_values",
                    element_id,
                    parameter_id,
                    file_id,
                    **to_value_columns(value),
                )

    def base_point(
        self, file_id: int, *coordinates: object, element_id: int = 1
    ) -> None:
        position = dict(zip((NORTH, EAST, HEIGHT, ANGLE), coordinates, strict=False))
        self.values(file_id, element_id, {KIND: BASE_POINT, **position})

    def level(
        self, file_id: int, element_id: int, name: object, elevation_ft: object
    ) -> None:
        self.values(
            file_id, element_id, {KIND: LEVEL, NAME: name, ELEVATION: elevation_ft}
        )

    def view(
        self, file_id: int, element_id: int, name: object, crop: object = ABSENT
    ) -> None:
        self.values(file_id, element_id, {VIEW_NAME: name, CROP: crop})

    def element(
        self,
        file_id: int,
        element_id: int,
        family: str | None,
        version: tuple | None = None,
        category: int | None = DOORS,
        type_name: str | None = "Standard",
    ) -> None:
        local_id = element_id + 1000
        self.add("element_instances", file_id, element_id, local_id, category, local_id)
        self.add("element_types", file_id, local_id, type_name, family)
        if version:
            self.add("file_families", file_id, local_id, *version)

    def link(
        self, file_id: int, element_id: int, target: str | None, workset: object
    ) -> None:
        self.element(file_id, element_id, "Связанная модель Revit", None, LINKS, target)
        if workset is not ABSENT:
            int_value_columns = {
                "value_type": 1,
                "value_int": 7,
                "display_str": workset,
            }
            self.values(file_id, element_id, {WORKSET: int_value_columns})

    def register(self, line: str) -> None:
        self.add("registry_lines", len(self.tables["registry_lines"]) + 1, line)

    def sheet(
        self, workbook: str, folder: str, sheet_no: int, name: str, rows: list[list]
    ) -> None:
        for row_no, cells in enumerate(rows, start=1):
            self.add("workbook_rows", workbook, folder, sheet_no, name, row_no, cells)

    def absorb(self, other: Portfolio, offset: int) -> None:
        """Append another portfolio's projects, adding ``offset`` to their project and file ids."""
        for table in ("projects", "model_files", *schemas.CONTENT_TABLES):
            for row in other.tables[table]:
                ids = {
                    key: row[key] + offset
                    for key in ("project_id", "file_id")
                    if key in row
                }
                self.tables[table].append(row | ids)

    def write(self, folder: Path) -> str:
        folder.mkdir(exist_ok=True)
        for table, rows in self.tables.items():
            pq.write_table(make_arrow_table(table, rows), folder / f"{table}.parquet")
        return str(folder)


# Project, section, error counts (coordinate, level, view, link, parameter) and family score.
BASELINE_SCORES = [
    (1, "РФ", 0, 1, 0, 0, 0, 0.0),
    (1, "АР", 1, 3, 2, 1, 2, 0.2),
    (1, "КР", 1, 1, 1, 0, 1, 0.67),
    (1, "Прочее", 0, 0, 1, 0, 0, 0.0),
    (4, "ОВ", 0, 2, 0, 0, 0, 1.0),
]
# Element id in file 11, family name, catalogue ids and expected status.
BASELINE_STATUSES = [
    (20, "Door", (1, 1), "approved"),
    (21, "Door", (1, 2), "outdated"),
    (22, "Pump", (2, 1), "archived"),
    (23, "Fan", (3, 1), "forbidden"),
    (24, "Door", None, "unregistered"),
    (25, "Wall", None, "system"),
    (26, "Stair", None, "in_place"),
    (27, "Door1", None, "suffix_copy"),
    (28, "Gate", (1, 1), "renamed"),
    (29, "Draft", None, "excluded"),
    (30, "Draft", (4, 1), "renamed"),
    (31, "Thing", None, "unknown"),
]


def make_baseline_portfolio() -> Portfolio:
    """Build a portfolio whose two active projects cover every origin, status and verdict.

    See `BASELINE_SCORES` for the expected scores.
    """
    p = Portfolio()
    for project in (
        (1, "Alpha", "active"),
        (2, "Beta", "Не выгружать"),
        (3, "Gamma", None),
    ):
        p.add("projects", *project)
    p.add("projects", 4, "Delta", "active")
    names = {10: "A_РФ", 11: "A_АР", 12: "A-АИ", 13: "A_КЖ", 14: "misc"}
    names |= {20: "B", 30: "C", 40: "D_ОВ"}
    for file_id, name in names.items():
        p.add("model_files", file_id, file_id // 10, f"{name}.rvt", MONDAY, MONDAY)

    p.base_point(10, 100.0, 200.0, 0.0, 15.0)
    p.base_point(11, 100.004, 200.0, 0.0, 15.0)
    p.base_point(12, 100.01, 200.0, 0.0, 15.0)
    p.base_point(13, 100.0, 200.0, 0.0)
    p.base_point(40, 1.0, 2.0, 3.0, 4.0)

    p.view(10, 2, "Navisworks", 0)
    p.view(11, 2, "NAVIS", 1)
    p.view(12, 2, "navis a")
    p.view(12, 3, "navis b")
    p.view(13, 2, "Plan")
    p.view(40, 2, "navis")

    p.link(11, 8, "A_РФ.rvt", "Walls")
    p.link(11, 9, "gone.rvt", "Floors")
    p.link(12, 8, "A_АР.rvt", "#links")
    p.link(13, 8, "A_КЖ.rvt", ABSENT)

    p.level(10, 4, "АР_+3.048_L2", 10.0)
    p.level(10, 5, "АР_+6096_L3", 20.0)
    p.level(10, 6, "КР_-1,524_B1", -5.0)
    p.level(11, 4, "АР_+3.048_L2", 11.0)
    p.level(11, 5, "Roof", 11.0)
    p.level(12, 4, "АР_+3.048_L2", 0.0)
    p.level(13, 4, "КР_-1,524_B1", -6.0)
    p.level(40, 4, "L1", 0.0)
    p.level(40, 5, "АР_+3.048_L2", 10.0)

    for file_id in (10, 40):
        for parameter_id, name in BUILT_IN_NAMES.items():
            p.add("parameter_defs", file_id, parameter_id, name, 0, "0")
    for definition in (
        (11, 100, "Mark", 1, "g-1"),
        (11, 101, "Mark", 0, "0"),
        (12, 101, "Mark", 0, "0"),
        (13, 102, "Code", 1, "g-x"),
    ):
        p.add("parameter_defs", *definition)
        p.values(definition[0], 20, {definition[1]: "x"})
    p.add("parameter_defs", 13, 103, "Code", 0, "0")
    p.register("PARAM\tg-1\tMark")

    p.add("categories", DOORS, "DOORS", "Doors", "Model", "Модель", None, 1)
    p.add("categories", LINKS, "LINKS", "Связанные файлы", "Model", "Модель", None, 0)
    for version in (
        (1, 1, "Door", 1, APPROVED),
        (1, 2, "Door", 2, OUTDATED),
        (2, 1, "Pump", 1, ARCHIVED),
        (3, 1, "Fan", 1, FORBIDDEN),
        (4, 1, "Draft", 1, DRAFT),
    ):
        p.add("family_catalog", *version)
    headers = list(workbooks.SYSTEM_FAMILIES.headers.values())
    p.sheet("system.xlsx", "system", 1, "Sheet", [headers, ["Basic", "Wall", "АР"]])

    for element_id, family, version, _ in BASELINE_STATUSES:
        p.element(11, element_id, family, version)
    p.add("type_values", 1026, IN_PLACE, 11, **to_value_columns(1))
    for file_id in (12, 13, 40):
        p.element(file_id, 20, "Door", (1, 1))
    p.element(13, 21, "Wall")
    p.element(13, 22, "Thing")
    return p


_FAMILIES = [
    "Door",
    "Door1",
    "Door11",
    "Door111",
    "Dor",
    "Дверь",
    "Дверь😀",
    "Двёрь",
    "",
    "x",
    " ",
]
_FAMILIES += [
    "Wall",
    "Wall ",
    "Pump",
    "Fan",
    "Draft",
    "Растровое изображение",
    "Stair",
    "Gate_1",
]
_NUMBERS = [
    0.0,
    -0.0,
    0.125,
    0.025,
    2.675,
    -0.004,
    0.00390625,
    -1e-8,
    5e-8,
    1,
    10.0,
    1e7 + 0.5,
]
_NUMBERS += [" 10 ", "+1e1", ".5", "5.", 2**53 + 1]
_BAD_NUMBERS = [
    None,
    "",
    "abc",
    "3d",
    "NaN",
    "1e999",
    "1 0",
    "\t1",
    "١",
    float("nan"),
    1e30,
    2e23,
]
_LEVEL_NAMES = [
    "АР_+3.048_L2",
    "АР_+3048",
    "КР_-1,524_B1",
    "АР_+0.0005_",
    "ар_+3.048",
    "L1",
    "",
]
_GUIDS = ["g-1", "g-1", "g-2", "g-3", "g-4", "G-1", "g-x", "0", "", None]


def unruly(seed: int, num_projects: int = 30) -> Portfolio:
    """Generate a fuzzed portfolio with low-cardinality values to get many duplicates, ties and nulls."""
    rng, p = random.Random(seed), Portfolio()
    _add_fuzzed_standards(p, rng)
    file_ids = rng.sample(range(-20, 40 * num_projects), 8 * num_projects)
    for project_id in range(num_projects):
        status = rng.choice(
            ["active"] * 12 + ["", "не выгружать", "Не выгружать", None]
        )
        name = rng.choice(["North", "South", "O'Hara", AUDITED_NAME, None])
        p.add("projects", project_id, name, status)
        inject_faults = rng.random() < 0.3
        for _ in range(rng.randint(0, 8)):
            _add_fuzzed_file(
                p, rng, project_id, file_ids.pop(), inject_faults and rng.random() < 0.5
            )
    for table in (*schemas.CONTENT_TABLES, "categories", "family_catalog"):
        rows = p.tables[table]
        rows += [dict(row) for row in rows if rng.random() < 0.04]
        rng.shuffle(rows)
    return p


def _add_fuzzed_standards(p: Portfolio, rng: random.Random) -> None:
    choice = rng.choice
    for line in (
        "\ufeffPARAM\tg-x\tBehind a byte-order mark",
        " \u00a0PARAM\tg-1\tMark\tTEXT\t\u2003",
        "PARAM\tg-2\tCode",
        'PARAM\tg-2\t"Quoted',
        "PARAM\tg-3\t0",
        "PARAM\tg-4",
        "PARAM\t\tNo guid",
        "*PARAM\tGUID\tNAME",
        "PARAM \tg-x\tSpaced",
        "",
    ):
        p.register(line)
    parents = [(1, None), (3, None), (3, 1), (4, 3), (5, 4)]
    parents += [(6, 7), (7, 6), (8, 8), (9, 99), (5, 6)]
    for category_id, parent_id in parents:
        p.add(
            "categories", category_id, "CAT", "Parts", "Model", "Модель", parent_id, 1
        )
    p.add("categories", LINKS, "LINKS", "Связанные файлы", "Model", "Модель", None, 1)
    p.add("categories", 10, None, None, "model", "Модель", None, None)

    statuses = [APPROVED] * 3 + [
        OUTDATED,
        ARCHIVED,
        FORBIDDEN,
        DRAFT,
        "разрешено",
        None,
    ]
    catalog_rows = [list(workbooks.CATALOG.headers.values())]
    for _ in range(45):
        name = choice(["Door", "Pump", "Fan", "Дверь", None])
        version = (
            choice([1, 2, 3, None]),
            choice([1, 2, 3]),
            name,
            choice([1, 2, None]),
            choice(statuses),
        )
        p.add("family_catalog", *version)
        if rng.random() < 0.85:
            catalog_rows.append(
                [None if cell is None else str(cell) for cell in version]
            )
    p.add("family_catalog", 4, 1, "Draft", 1, DRAFT)
    p.add("family_catalog", None, None, "Fan", None, FORBIDDEN)
    catalog_rows += [
        ["07", "-1", "New", "3000000000"],
        ["1.0", " 2", "+3", "٣"],
        [None, ""],
        [],
    ]
    p.sheet("catalog.xlsx", "catalog", 1, "Export", catalog_rows)
    p.sheet("broken.xlsx", "catalog", 1, "Export", [catalog_rows[0][1:], ["8", "8"]])

    family_header = "Семейство"
    type_header = "Типоразмер семейства"
    section_header = "Раздел"
    system_rows = [
        [family_header, section_header, family_header, type_header, "Note"],
        ["Wall", "АР", "Stair"],
        ["", None, "x"],
    ]
    p.sheet("system.xlsx", "system", 1, "List", system_rows)
    p.sheet(
        "system.xlsx",
        "system",
        2,
        "Drafts",
        [[type_header, family_header, section_header], ["a", "Stair", "АР"]],
    )
    scope_rows = [["Проектный элемент", family_header]]
    scope_rows += [[None, name] for name in ("Door", "Door", "-", "Gone")]
    scope_rows += [["a", "\u00a0"], ["b", "/xa0"], ["c"]]
    for sheet_no, name in enumerate(
        ("АР_Семейства", "ТХ_Семейства", "ВК_Семейства"), start=1
    ):
        p.sheet("scope.xlsx", "scope", sheet_no, name, scope_rows)
    headers = list(workbooks.ASSIGNMENTS.headers.values())
    project_regions = [
        ("North", "A"),
        ("North", "B"),
        ("North", "A"),
        ("South", None),
        ("O'Hara", "A"),
    ]
    assignment_rows = [
        [name, *["007"] * 7, region] for name, region in [*project_regions, (None, "B")]
    ]
    p.sheet(
        "people.xlsx", "assignments", 2, "Сводная таблица", [headers, *assignment_rows]
    )


def _add_fuzzed_file(
    p: Portfolio, rng: random.Random, project_id: int, file_id: int, inject_faults: bool
) -> None:
    choice = rng.choice

    def maybe_replace(
        default: object, *alternatives: object, probability: float = 0.1
    ) -> object:
        return choice(alternatives) if rng.random() < probability else default

    def maybe_corrupt(default: object, *invalid_values: object) -> object:
        return maybe_replace(
            default, *invalid_values, probability=0.12 if inject_faults else 0
        )

    def random_file_name() -> str:
        tokens = ["_РФ", "_РФ", "_АР", "-АИ", "_КР_АР", "_КЖ", "_КФ", "_AP", "-ВНС"]
        return choice("AB") + choice(tokens)

    def random_timestamp() -> object:
        offset = timedelta(
            days=choice([0, 7, 13, 14, 30, 35, 38]), microseconds=choice([0, 0, -1, 1])
        )
        return maybe_replace(MONDAY + offset, None)

    if rng.random() < 0.97:
        file_project_id = maybe_replace(project_id, None, 9999, probability=0.04)
        p.add(
            "model_files",
            file_id,
            file_project_id,
            maybe_corrupt(random_file_name(), None),
            random_timestamp(),
            random_timestamp(),
        )
    for parameter_id, name in BUILT_IN_NAMES.items():
        if rng.random() < 0.9:
            name = maybe_replace(name, None, "Имя", "Я", probability=0.02)
            p.add(
                "parameter_defs",
                file_id,
                parameter_id,
                name,
                maybe_replace(0, None, 1, 2),
                "0",
            )
    for parameter_id in rng.sample(range(6, 14), 4):
        name = choice(["Mark", "Code", "mark ", "Other", "", None, "Имя вида"])
        is_shared, guid = choice(
            [(0, "0"), (1, choice(_GUIDS)), (1, choice(_GUIDS)), (None, choice(_GUIDS))]
        )
        p.add("parameter_defs", file_id, parameter_id, name, is_shared, guid)

    for element_id in range(choice([0, 1, 1, 1, 1, 1, 2])):
        coordinates = (
            maybe_corrupt(maybe_replace(0.12, ABSENT, *_NUMBERS), "1,5", *_BAD_NUMBERS)
            for _ in range(4)
        )
        p.base_point(file_id, *coordinates, element_id=element_id)
    for element_id in range(2, 2 + choice([0, 1, 1, 1, 2])):
        name = choice(["Navisworks", "a\nNAVIS", "navis", "navİs", "Plan", None])
        p.view(
            file_id, element_id, name, choice([ABSENT, None, 0, 0, 1, 1.0, "1.00", "1"])
        )
    for element_id in range(4, 4 + rng.randint(0, 4)):
        name = maybe_corrupt(
            maybe_replace(choice(_LEVEL_NAMES), None, ABSENT),
            "АР_+x",
            "КР_-",
            "АР_+1e15",
        )
        elevation_ft = choice(
            [10.0, 10.0, -5.0, 0.0, 5, "2,5", 0.625, 7.5, 300.0, -9e14, None, ABSENT]
        )
        p.level(
            file_id, element_id, name, maybe_corrupt(elevation_ft, 1e15, *_BAD_NUMBERS)
        )
    for element_id in range(8, 8 + rng.randint(0, 3)):
        workset = choice(["#links", "01_АР", "связи", "СВЯЗИ", "_AP", "", None, ABSENT])
        p.link(file_id, element_id, maybe_replace(random_file_name(), None), workset)

    mixed_values = [
        *_NUMBERS,
        *_BAD_NUMBERS,
        "  ",
        {},
        {"value_type": -1, "display_str": "shown"},
    ]
    for type_id in range(-1, 6):
        for _ in range(maybe_corrupt(maybe_replace(1, 2), 0)):
            p.add(
                "element_types",
                file_id,
                type_id,
                "Standard",
                maybe_corrupt(choice(_FAMILIES), None),
            )
        for _ in range(maybe_replace(1, 0, 2, probability=0.3)):
            version = choice([1, 2, 3, 4, 9, None]), choice([1, 2, 3, None])
            p.add("file_families", file_id, type_id, *version)
        p.add(
            "type_values",
            type_id,
            choice([IN_PLACE, CROP]),
            file_id,
            **to_value_columns(choice([0, 0, 1, None])),
        )
        p.add(
            "type_values",
            type_id,
            rng.randint(6, 12),
            file_id,
            **to_value_columns(choice(mixed_values)),
        )
        if rng.random() < 0.04:
            p.add(
                "type_values",
                type_id,
                VIEW_NAME,
                file_id,
                **to_value_columns(choice([LEVEL, "navis"])),
            )
    for _ in range(rng.randint(0, 9)):
        element_id = maybe_replace(rng.randint(20, 40), 2, 4)
        type_id = choice([None, *range(-1, 5)])
        category = choice([DOORS] * 12 + [None, 99, *range(3, 11)])
        p.add(
            "element_instances",
            file_id,
            element_id,
            type_id,
            category,
            maybe_replace(type_id, None, 5),
        )
        in_place_flag = maybe_replace(ABSENT, 0, 1, "1.00", probability=0.3)
        p.values(
            file_id,
            element_id,
            {IN_PLACE: in_place_flag, rng.randint(6, 12): choice(mixed_values)},
        )
