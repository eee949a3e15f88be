"""Parse archived HTTP responses: headers, payload, and the text and links of an HTML page."""

import html
import re
import zlib
from dataclasses import dataclass, field

import zstandard

from walkmatch.llm.markup import BLOCK_TAGS, BREAK_TAGS, shorten_numeric_char_refs
from walkmatch.llm.warc import parse_header_fields

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template|title)(?![\w-])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+|[!?/])((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LINE_BREAKING_TAGS = frozenset(
    slash + tag for tag in BLOCK_TAGS | BREAK_TAGS for slash in ("", "/")
)

# The attribute that holds the URL for each linking element.
_LINK_ATTRIBUTE_BY_TAG = {"a": "href", "area": "href", "base": "href", "link": "href"}
_LINK_ATTRIBUTE_BY_TAG |= {"form": "action", "iframe": "src", "img": "src"}


class PayloadDecodeError(ValueError):
    """Raised when a payload does not match its declared encoding, or the encoding is unknown."""


@dataclass(frozen=True)
class Response:
    """An HTTP response. A block without a status line is treated entirely as payload."""

    status_line: str
    headers: list[tuple[str, str]]
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        """Parse the content block of a WARC response record."""
        if not block.startswith(b"HTTP/"):
            return cls("", [], block)
        head, *payload = _HEADER_END_PATTERN.split(block, maxsplit=1)
        head = head.decode("latin-1")
        return cls(
            head.partition("\n")[0].strip(),
            parse_header_fields(head),
            b"".join(payload),
        )

    def header(self, name: str) -> str:
        """Return the lower-cased value of the first matching header, or an empty string.

        ``name`` must be lower-case.
        """
        return next(
            (value.lower() for key, value in self.headers if key.lower() == name), ""
        )

    def _unchunked(self) -> bytes:
        """Decode chunked transfer encoding.

        Crawlers often join the chunks but keep the header, so a payload without chunks is returned
        unchanged.
        """
        if "chunked" not in self.header("transfer-encoding"):
            return self.payload
        chunks, pos = [], 0
        while pos < len(self.payload) and (
            match := _CHUNK_SIZE_PATTERN.match(self.payload, pos)
        ):
            pos = match.end() + int(match[1], 16)
            chunks.append(self.payload[match.end() : pos])
        return b"".join(chunks) if chunks else self.payload

    def _decompressed(self) -> bytes:
        body = self._unchunked()
        encoding = self.header("content-encoding")
        try:
            if encoding in ("gzip", "x-gzip", "deflate"):
                has_header = encoding != "deflate" or body.startswith(b"\x78")
                return zlib.decompress(
                    body, 32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
                )
            if encoding == "zstd":
                return zstandard.ZstdDecompressor().decompressobj().decompress(body)
        except (zlib.error, zstandard.ZstdError) as error:
            raise PayloadDecodeError(f"broken {encoding} content") from error
        if encoding not in ("", "identity"):
            raise PayloadDecodeError(f"unknown content encoding {encoding}")
        return body

    def text(self) -> str:
        """Decode the body with the charset declared in its headers or markup, or else as UTF-8."""
        body = self._decompressed()
        match = _CHARSET_PATTERN.search(
            f"{self.header('content-type')} {body[:1024].decode('latin-1')}"
        )
        try:
            text = body.decode(match[1] if match else "utf-8", "replace")
        except (LookupError, UnicodeError):
            text = body.decode(errors="replace")
        return text.removeprefix("\ufeff")


@dataclass
class Page:
    """The text, metadata and links of an HTML page. Link URLs are left unresolved."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def _normalize_text(markup: str) -> str:
    return " ".join(html.unescape(markup).split())


def parse_page(markup: str) -> Page:
    """Extract an HTML page's full text (one line per block), title, meta elements and links."""
    page = Page()
    parts = _MARKUP_PATTERN.split(shorten_numeric_char_refs(markup))
    lines = [[parts[0]]]
    for raw_tag, content, tag, attributes, text in zip(
        *(parts[i::5] for i in range(1, 6))
    ):
        tag = (tag or raw_tag or "").lower()
        if tag in _LINE_BREAKING_TAGS:
            lines.append([])
        elif tag == "title" and page.title is None:
            page.title = _normalize_text(content or "")
        elif tag == "meta" or tag in _LINK_ATTRIBUTE_BY_TAG:
            pairs = _ATTRIBUTE_PATTERN.findall(attributes)
            values = {
                name.lower(): html.unescape("".join(value)) for name, *value in pairs
            }
            if tag == "meta":
                page.metas.append(values)
            elif url := values.get(_LINK_ATTRIBUTE_BY_TAG[tag]):
                page.links.append(
                    {
                        "path": f"{tag.upper()}@/{_LINK_ATTRIBUTE_BY_TAG[tag]}",
                        "url": url,
                    }
                )
        if text:
            lines[-1].append(text)
    page.text = "\n".join(
        filter(None, (_normalize_text("".join(line)) for line in lines if line))
    )
    return page
