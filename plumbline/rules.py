"""The organisation's modelling conventions, defining every literal that the audits match on."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class Rules:
    """Codes, names and tokens as they appear in the exports. Text is always compared exactly."""

    # Status that excludes a project from the audit.
    inactive_status: str = "Не выгружать"

    # Mapping of file-name tokens to design sections, in order of precedence.
    section_tokens: tuple[tuple[str, str], ...] = (
        ("АР", "АР"),
        ("КР", "КР"),
        ("ВК", "ВК"),
        ("ОВ", "ОВ"),
        ("ИТП", "ИТП"),
        ("СС", "СС"),
        ("КЖ", "КР"),
        ("ЭОМ", "ЭОМ"),
        ("РФ", "РФ"),
        ("ТМ", "ИТП"),
        ("ПТ", "ВК"),
        ("АИ", "АР"),
        ("ТХ", "ТХ"),
        ("ВНС", "ВК"),
        ("КФ", "КФ"),
        ("АПТ", "СС"),
        ("ТЭ", "АР"),
    )
    token_separators: tuple[str, ...] = ("_", "-")
    other_section: str = "Прочее"
    datum_section: str = "РФ"

    # Parameter ids with a fixed meaning in every file.
    workset_parameter_id: int = -1002053
    in_place_parameter_id: int = 5
    last_built_in_parameter_id: int = 5

    # Marker value that identifies a base point, and the names of its four coordinates.
    base_point_marker: str = "Базовая точка проекта"
    north_attribute: str = "С/Ю"
    east_attribute: str = "В/З"
    height_attribute: str = "Отм"
    angle_attribute: str = "Угол от истинного севера"

    # Marker value that identifies a level, its attributes, and prefixes of names with a height.
    level_marker: str = "Уровень"
    level_name_attribute: str = "Имя"
    level_elevation_attribute: str = "Фасад"
    level_height_prefixes: tuple[str, ...] = ("АР_-", "АР_+", "КР_-", "КР_+")
    duplicate_level_message: str = "Модель: %s дублируется отметка: %d"

    # View attributes, and the name keyword that identifies the export view.
    view_name_attribute: str = "Имя вида"
    view_crop_attribute: str = "Границы 3D вида"
    export_view_keyword: str = "navis"

    # Link category, workset attribute, and the tokens that identify an accepted workset.
    link_category: str = "Связанные файлы"
    workset_attribute: str = "Рабочий набор"
    accepted_workset_tokens: tuple[str, ...] = (
        "#",
        "!",
        "02_",
        "_АР",
        "_ВК",
        "_КФ",
        "_ОВ",
        "_ЭОМ",
        "_СС",
        "_РФ",
        "_КР",
        "Связ",
        "связ",
    )

    # Inclusion and exclusion criteria for the family score.
    model_category_type: str = "Model"
    model_category_class: str = "Модель"
    unscored_sections: tuple[str, ...] = ("РФ", "КФ")
    unscored_families: tuple[str, ...] = (
        "Связанная модель Revit",
        "Растровое изображение",
    )

    # Lifecycle statuses of the family catalogue.
    approved_status: str = "Разрешено"
    outdated_status: str = "Устарело"
    archived_status: str = "Архив"
    forbidden_status: str = "Запрещено"
    draft_status: str = "Редактируется"

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> Rules:
        """Build rules from parsed JSON, using defaults for omitted settings."""
        return cls(**{name: _freeze(value) for name, value in settings.items()})


def _freeze(value: Any) -> Any:
    return tuple(_freeze(item) for item in value) if isinstance(value, list) else value


DEFAULT_RULES = Rules()
