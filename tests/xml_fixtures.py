"""Small register members built by the tests. All ids, names and dates are made up for the tests."""

from __future__ import annotations

import datetime as dt

from firmpanel.schemas import MEMBER_SCHEMA

DOC_DEFAULTS = {"ВидСубМСП": "1", "ДатаСост": "10.01.2024", "ДатаВклМСП": "01.08.2016",
                "КатСубМСП": "1", "ПризНовМСП": "2", "СведСоцПред": "2", "ССЧР": "7"}


def doc(attrs: dict | None = None, inn: str | None = "0200000001", licences: list | None = None,
        extra_org: str | None = None, wrap: str | None = None, drop: tuple = ()) -> str:
    """One record element; ``attrs`` overrides defaults, ``drop`` removes attributes."""
    a = {**DOC_DEFAULTS, **(attrs or {})}
    for k in drop:
        a.pop(k, None)
    attr_text = " ".join(f'{k}="{v}"' for k, v in a.items())
    children = ""
    if inn is not None:
        children += f'<ОргВклМСП ИННЮЛ="{inn}" НаимОрг="ООО ТЕСТ"/>'
    elif inn is None and "org_without_id" in (attrs or {}):
        children += "<ОргВклМСП/>"
    if extra_org is not None:
        children += f'<ОргВклМСП ИННЮЛ="{extra_org}"/>'
    children += '<СведМН КодРегион="77"/><СвОКВЭД><СвОКВЭДОсн КодОКВЭД="47.11"/><СвОКВЭДДоп КодОКВЭД="46.90"/></СвОКВЭД>'
    for lic in licences or []:
        children += "<СвЛиценз/>" if lic is None else f'<СвЛиценз НомЛиценз="{lic}"/>'
    element = f"<Документ {attr_text}>{children}</Документ>"
    return f"<{wrap}>{element}</{wrap}>" if wrap else element


def member_body(*docs: str, encoding: str = "UTF-8") -> bytes:
    text = f'<?xml version="1.0" encoding="{encoding}"?>\n<Файл ИдФайл="TEST">{"".join(docs)}</Файл>'
    return text.encode("cp1251" if encoding.lower() == "windows-1251" else "utf-8")


def members_frame(spark, rows: list[tuple]):
    """``rows`` of (archive, member, received_at, body)."""
    return spark.createDataFrame(rows, MEMBER_SCHEMA)


T0 = dt.datetime(2024, 1, 12, 8, 0, 0)
