"""Raw register records from one XML member, read as a stream of elements.

Only attribute text is extracted here; which records are kept and how values are typed is decided
by Spark expressions in ``firmpanel.operators.registry``. The parser honours the encoding declared
in the XML prolog (UTF-8 or windows-1251) and fails on anything that is not well-formed XML.
"""

from __future__ import annotations

import io
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator
from typing import BinaryIO, TypeVar

T = TypeVar("T")

# Element and attribute names of the register format.
DOC = "Документ"                # one register record
KIND = "ВидСубМСП"              # subject kind: 1 legal entity, 2 sole trader, 3 farm head
STATUS_DATE = "ДатаСост"        # status date of the record
INCLUSION_DATE = "ДатаВклМСП"   # date of entry into the register
CATEGORY = "КатСубМСП"          # size category
SIGN_NEW = "ПризНовМСП"         # newly created flag
SIGN_SOCIAL = "СведСоцПред"     # social enterprise flag
HEADCOUNT = "ССЧР"              # average headcount
ORG = "ОргВклМСП"               # legal entity child
ORG_INN = "ИННЮЛ"               # legal entity taxpayer id
LICENSE = "СвЛиценз"            # licence child
LICENSE_NUMBER = "НомЛиценз"    # licence number
LOCATION = "СведМН"             # location child
REGION_CODE = "КодРегион"       # region code
OKVED = "СвОКВЭД"               # industry codes child
OKVED_MAIN = "СвОКВЭДОсн"       # main industry code element
OKVED_OTHER = "СвОКВЭДДоп"      # secondary industry code element
OKVED_CODE = "КодОКВЭД"         # industry code attribute

RECORD_FIELDS = (
    "kind", "status_date", "inclusion_date", "category", "sign_new", "sign_social",
    "headcount", "inn", "has_license_number", "region", "main_okved", "other_okved",
)


def _record(doc: ET.Element) -> dict:
    org = doc.find(ORG)
    location = doc.find(LOCATION)
    okved = doc.find(OKVED)
    main = okved.find(OKVED_MAIN) if okved is not None else None
    others = okved.findall(OKVED_OTHER) if okved is not None else []
    return {
        "kind": doc.get(KIND),
        "status_date": doc.get(STATUS_DATE),
        "inclusion_date": doc.get(INCLUSION_DATE),
        "category": doc.get(CATEGORY),
        "sign_new": doc.get(SIGN_NEW),
        "sign_social": doc.get(SIGN_SOCIAL),
        "headcount": doc.get(HEADCOUNT),
        "inn": org.get(ORG_INN) if org is not None else None,
        "has_license_number": any(lic.get(LICENSE_NUMBER) is not None for lic in doc.findall(LICENSE)),
        "region": location.get(REGION_CODE) if location is not None else None,
        "main_okved": main.get(OKVED_CODE) if main is not None else None,
        "other_okved": [o.get(OKVED_CODE) for o in others] if okved is not None else None,
    }


def iter_records(body: bytes | BinaryIO) -> Iterator[dict]:
    """The ``Документ`` elements below the root, one at a time; each is let go once it is read.

    Raises what the parser raises if the body is not XML, which may be after many records.
    """
    elements, last = ET.iterparse(io.BytesIO(body) if isinstance(body, bytes) else body), None
    for _, elem in elements:
        if elem.tag == DOC:
            if last is not None:
                yield last
            last = _record(elem)
            elem.clear()
    # The root ends last and is no record, whatever its name.
    if last is not None and elements.root.tag != DOC:
        yield last


def read_records(body: bytes | BinaryIO, gather: Callable[[Iterator[dict]], T] = list) -> tuple[T | None, str | None]:
    """All records of ``body`` as ``gather`` collects them, or ``(None, message)`` if the body is not XML."""
    try:
        return gather(iter_records(body)), None
    except ET.ParseError as exc:
        return None, f"ParseError: {exc}"
    except (LookupError, ValueError, UnicodeError) as exc:
        return None, f"{type(exc).__name__}: {exc}"
