"""A reader for lists of plain records in the Java Object Serialization Stream Protocol.

The reader only parses data. It never loads classes or executes code from the stream, so untrusted
files are safe to convert.
"""

import io
import struct
from dataclasses import dataclass, field
from typing import Any

# Protocol constants: the stream header, type codes, class flags and the base handle.
_HEADER = b"\xac\xed\x00\x05"
_NULL = 0x70
_HANDLE = 0x71
_CLASS_DESCRIPTION = 0x72
_OBJECT = 0x73
_STRING = 0x74
_CLASS = 0x76
_BLOCK = 0x77
_END_OF_BLOCK = 0x78
_LONG_BLOCK = 0x7A
_HAS_WRITE_METHOD = 0x01
_FIRST_HANDLE = 0x7E0000

# The struct format character for each primitive field type.
_PRIMITIVES = {
    "B": "b",
    "C": "H",
    "D": "d",
    "F": "f",
    "I": "i",
    "J": "q",
    "S": "h",
    "Z": "?",
}

_END_MARKER = object()
_WRITTEN_OBJECTS_KEY = "<written>"


class StreamError(ValueError):
    """Raised when the input is not a complete, well-formed serialized list."""


@dataclass
class _Class:
    flags: int = 0
    layout: str = ">"
    primitives: list[str] = field(default_factory=list)
    objects: list[str] = field(default_factory=list)
    parent: "_Class | None" = None


class _ObjectStreamReader:
    def __init__(self, data: bytes) -> None:
        self._read = io.BytesIO(data).read
        self._handles: dict[int, Any] = {}

    def _unpack(self, struct_format: str) -> tuple:
        return struct.unpack(struct_format, self._read(struct.calcsize(struct_format)))

    def _sized(self, length_format: str) -> bytes:
        return self._unpack(f"{self._unpack(length_format)[0]}s")[0]

    def _text(self) -> str:
        return self._sized(">H").decode(errors="replace")

    def _remember(self, value: Any) -> Any:
        self._handles[_FIRST_HANDLE + len(self._handles)] = value
        return value

    def value(self) -> Any:
        type_code = self._read(1)[0]
        if type_code == _HANDLE:
            return self._handles[self._unpack(">i")[0]]
        if type_code == _OBJECT:
            descriptor = self.value()
            return self._fill(self._remember({}), descriptor)
        if type_code == _NULL:
            return None
        if type_code == _END_OF_BLOCK:
            return _END_MARKER
        if type_code == _CLASS_DESCRIPTION:
            return self._class()
        if type_code == _STRING:
            return self._remember(self._text())
        if type_code == _CLASS:
            return self._remember(self.value())
        if type_code in (_BLOCK, _LONG_BLOCK):
            return self._sized("B" if type_code == _BLOCK else ">I")
        raise StreamError(f"unsupported type code {type_code:#x}")

    def _until_end(self) -> list:
        return list(iter(self.value, _END_MARKER))

    def _class(self) -> _Class:
        self._text()
        descriptor = self._remember(_Class())
        _, descriptor.flags, num_fields = self._unpack(">qBH")
        for _ in range(num_fields):
            field_type = chr(self._unpack("B")[0])
            name = self._text()
            if field_type in _PRIMITIVES:
                descriptor.layout += _PRIMITIVES[field_type]
                descriptor.primitives.append(name)
            else:
                self.value()
                descriptor.objects.append(name)
        self._until_end()
        descriptor.parent = self.value()
        return descriptor

    def _fill(self, record: dict, descriptor: _Class) -> dict:
        if descriptor.parent is not None:
            self._fill(record, descriptor.parent)
        record.update(zip(descriptor.primitives, self._unpack(descriptor.layout)))
        for name in descriptor.objects:
            record[name] = self.value()
        if descriptor.flags & _HAS_WRITE_METHOD:
            record[_WRITTEN_OBJECTS_KEY] = self._until_end()
        return record


def read_list(data: bytes) -> list[dict[str, Any]]:
    """Deserialize a Scala or Java list, returning each object as a dict of its fields.

    A Scala list ends with a sentinel object, which is included in the result.
    """
    if not data.startswith(_HEADER):
        raise StreamError("not an object stream")
    try:
        root = _ObjectStreamReader(data[len(_HEADER) :]).value()
    except (struct.error, LookupError, AttributeError, RecursionError) as error:
        raise StreamError("truncated or malformed stream") from error
    if not isinstance(root, dict) or _WRITTEN_OBJECTS_KEY not in root:
        raise StreamError("the stream does not hold a list")
    return [item for item in root[_WRITTEN_OBJECTS_KEY] if isinstance(item, dict)]
