"""Per-document decoding of RDF text into statements.

This is the one piece of per-row Python in the package: Spark has no RDF reader, so each
fetched page is decoded on the executors (see ``catalogframes.sources.pages``), and every
later step runs on the resulting statement table.  Three syntaxes are read:

* RDF/XML through the standard library's expat parser (namespace aware, so ``dct:`` and
  ``dcterms:`` give the same predicate).  Documents with a DTD are refused.
* Turtle, including prefixes, ``a``, ``;`` and ``,`` lists, ``[ ]`` nodes, collections and
  tagged or typed literals.
* N-Triples, as the strict subset of the Turtle grammar.

A statement is the tuple ``(s, p, o, o_kind, lang, datatype)``; blank nodes are written
``_:label`` and language tags are lower-cased.  Relative IRIs stay as written.
"""

from __future__ import annotations

import re
from functools import lru_cache
from xml.parsers import expat

from catalogframes.namespaces import RDF, XML_NS, XSD


class RDFSyntaxError(ValueError):
    """The document cannot be read as its declared syntax."""


# --------------------------------------------------------------------------- Turtle / N-Triples

_TOKEN = re.compile(
    r"""
    [ \t\r\n]*(?:
    (?P<comment>\#[^\r\n]*)
  | (?P<iri><(?:[^<>"{}|^`\\\x00-\x20]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*>)
  | (?P<bnode>_:[A-Za-z0-9_](?:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-])?)
  | (?P<long>\"\"\"(?:[^"\\]|\\.|"(?!""))*\"\"\"|'''(?:[^'\\]|\\.|'(?!''))*''')
  | (?P<str>"(?:[^"\\\n\r]|\\.)*"|'(?:[^'\\\n\r]|\\.)*')
  | (?P<lang>@[A-Za-z]+(?:-[A-Za-z0-9]+)*)
  | (?P<dtype>\^\^)
  | (?P<num>[+-]?(?:(?:\d+\.?\d*|\.\d+)[eE][+-]?\d+|\d*\.\d+|\d+))
  | (?P<pname>(?:[A-Za-z][\w\-]*(?:\.[\w\-]+)*)?:(?:[\w\-:%]|\\[^\s]|\.(?=[\w\-:%]))*)
  | (?P<kw>\b(?i:PREFIX|BASE)\b|\btrue\b|\bfalse\b|\ba\b)
  | (?P<punct>[.;,\[\]()])
    )
    """,
    re.VERBOSE,
)

_SPACE = re.compile(r"[ \t\r\n]*")

_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
_ESCAPE_RE = re.compile(r"\\(u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|.)", re.S)


def _unescape(text: str) -> str:
    def repl(m: re.Match) -> str:
        e = m.group(1)
        if e[0] in "uU" and len(e) > 1:
            return chr(int(e[1:], 16))
        if e in _ESCAPES:
            return _ESCAPES[e]
        raise RDFSyntaxError(f"bad escape \\{e}")

    return _ESCAPE_RE.sub(repl, text) if "\\" in text else text


def _label_stem(text: str) -> str:
    """How generated blank node labels begin: with a word that the document itself doesn't hold."""
    stem = "genid"
    while stem in text:
        stem += "x"
    return stem


def _tokenize(text: str):
    """Kind and text of every token, and at last a pair of None."""
    pos, n = 0, len(text)
    out = []
    match = _TOKEN.match
    while pos < n:
        m = match(text, pos)
        if m is None:
            pos = _SPACE.match(text, pos).end()
            if pos < n:
                raise RDFSyntaxError(f"unexpected character at offset {pos}")
            break
        kind, value = m.lastgroup, m[m.lastindex]
        if kind == "lang" and value in ("@prefix", "@base"):
            kind = "directive"
        if kind != "comment":
            out.append((kind, value))
        pos = m.end()
    out.append((None, None))
    return out


class _TurtleReader:
    def __init__(self, text: str, strict: bool):
        self.toks = _tokenize(text)
        self.i = 0
        self.strict = strict
        self.prefixes: dict[str, str] = {}
        self.out: list[tuple] = []
        self.stem = _label_stem(text)
        self.anon = 0

    def peek(self):
        return self.toks[self.i]

    def take(self):
        tok = self.toks[self.i]
        if tok[0] is None:
            raise RDFSyntaxError("unexpected end of document")
        self.i += 1
        return tok

    def expect(self, value: str):
        kind, val = self.take()
        if val != value:
            raise RDFSyntaxError(f"expected {value!r}, found {val!r}")

    def fresh(self) -> str:
        self.anon += 1
        return f"_:{self.stem}{self.anon}"

    def iri(self, raw: str) -> str:
        return _unescape(raw[1:-1]) if "\\" in raw else raw[1:-1]

    def pname(self, raw: str) -> str:
        if self.strict:
            raise RDFSyntaxError("prefixed names are not allowed in N-Triples")
        prefix, _, local = raw.partition(":")
        if prefix not in self.prefixes:
            raise RDFSyntaxError(f"undeclared prefix {prefix!r}")
        return self.prefixes[prefix] + (re.sub(r"\\(.)", r"\1", local) if "\\" in local else local)

    def parse(self) -> list[tuple]:
        while self.peek()[0] is not None:
            kind, val = self.peek()
            if kind == "directive" or (kind == "kw" and val.upper() in ("PREFIX", "BASE")):
                if self.strict:
                    raise RDFSyntaxError("directives are not allowed in N-Triples")
                self.directive()
            else:
                self.triples()
                self.expect(".")
        return self.out

    def directive(self):
        kind, val = self.take()
        sparql_style = kind == "kw"
        if val.lower().endswith("prefix"):
            k, name = self.take()
            if k != "pname" or not name.endswith(":"):
                raise RDFSyntaxError("bad prefix declaration")
            k, ref = self.take()
            if k != "iri":
                raise RDFSyntaxError("bad prefix IRI")
            self.prefixes[name[:-1]] = self.iri(ref)
        else:
            k, ref = self.take()
            if k != "iri":
                raise RDFSyntaxError("bad base IRI")
        if not sparql_style:
            self.expect(".")

    def subject(self):
        kind, val = self.take()
        if kind == "iri":
            return self.iri(val), "iri"
        if kind == "pname":
            return self.pname(val), "iri"
        if kind == "bnode":
            return val, "bnode"
        if val == "[" and not self.strict:
            node = self.fresh()
            if self.peek()[1] != "]":
                self.predicate_objects(node)
            self.expect("]")
            return node, "bnode"
        if val == "(" and not self.strict:
            return self.collection(), "bnode"
        raise RDFSyntaxError(f"bad subject {val!r}")

    def triples(self):
        kind, val = self.peek()
        if val == "[" and not self.strict:
            self.take()
            node = self.fresh()
            if self.peek()[1] != "]":
                self.predicate_objects(node)
            self.expect("]")
            if self.peek()[1] != ".":
                self.predicate_objects(node)
            return
        subj, _ = self.subject()
        self.predicate_objects(subj)

    def predicate(self) -> str:
        kind, val = self.take()
        if kind == "iri":
            return self.iri(val)
        if kind == "pname":
            return self.pname(val)
        if kind == "kw" and val == "a" and not self.strict:
            return RDF + "type"
        raise RDFSyntaxError(f"bad predicate {val!r}")

    def predicate_objects(self, subj: str):
        while True:
            pred = self.predicate()
            self.objects(subj, pred)
            if self.strict or self.peek()[1] != ";":
                return
            while self.peek()[1] == ";":
                self.take()
            if self.peek()[1] in (".", "]", None):
                return

    def objects(self, subj: str, pred: str):
        while True:
            self.object(subj, pred)
            if self.strict or self.peek()[1] != ",":
                return
            self.take()

    def emit(self, s, p, o, kind, lang=None, dt=None):
        self.out.append((s, p, o, kind, lang, dt))

    def object(self, subj: str, pred: str):
        kind, val = self.take()
        if kind == "iri":
            self.emit(subj, pred, self.iri(val), "iri")
        elif kind == "pname":
            self.emit(subj, pred, self.pname(val), "iri")
        elif kind == "bnode":
            self.emit(subj, pred, val, "bnode")
        elif kind in ("str", "long"):
            if kind == "long" and self.strict:
                raise RDFSyntaxError("long strings are not allowed in N-Triples")
            text = _unescape(val[3:-3] if kind == "long" else val[1:-1])
            nk, nv = self.peek()
            if nk == "lang":
                self.take()
                self.emit(subj, pred, text, "literal", nv[1:].lower(), None)
            elif nk == "dtype":
                self.take()
                dk, dv = self.take()
                if dk == "iri":
                    dt = self.iri(dv)
                elif dk == "pname":
                    dt = self.pname(dv)
                else:
                    raise RDFSyntaxError("bad datatype")
                self.emit(subj, pred, text, "literal", None, dt)
            else:
                self.emit(subj, pred, text, "literal")
        elif kind == "num" and not self.strict:
            if re.fullmatch(r"[+-]?\d+", val):
                dt = XSD + "integer"
            elif "e" in val.lower():
                dt = XSD + "double"
            else:
                dt = XSD + "decimal"
            self.emit(subj, pred, val, "literal", None, dt)
        elif kind == "kw" and val in ("true", "false") and not self.strict:
            self.emit(subj, pred, val, "literal", None, XSD + "boolean")
        elif val == "[" and not self.strict:
            node = self.fresh()
            self.emit(subj, pred, node, "bnode")
            if self.peek()[1] != "]":
                self.predicate_objects(node)
            self.expect("]")
        elif val == "(" and not self.strict:
            head = self.collection()
            self.emit(subj, pred, head, "iri" if head == RDF + "nil" else "bnode")
        else:
            raise RDFSyntaxError(f"bad object {val!r}")

    def collection(self) -> str:
        items = []
        while self.peek()[1] != ")":
            node = self.fresh()
            items.append(node)
            self.object(node, RDF + "first")
        self.take()
        if not items:
            return RDF + "nil"
        for cur, nxt in zip(items, items[1:] + [None]):
            if nxt is None:
                self.emit(cur, RDF + "rest", RDF + "nil", "iri")
            else:
                self.emit(cur, RDF + "rest", nxt, "bnode")
        return items[0]


def parse_turtle(text: str) -> list[tuple]:
    """Statements of a Turtle document, in the order they are written."""
    return _TurtleReader(text, strict=False).parse()


def parse_ntriples(text: str) -> list[tuple]:
    """Statements of an N-Triples document, one per line."""
    return _TurtleReader(text, strict=True).parse()


# --------------------------------------------------------------------------- RDF/XML

_ABOUT, _NODE_ID, _ID = RDF + " about", RDF + " nodeID", RDF + " ID"
_RESOURCE, _DATATYPE, _PARSE_TYPE = RDF + " resource", RDF + " datatype", RDF + " parseType"
_LANG = XML_NS + " lang"
_RDF_SYNTAX_NAMES = {"RDF", "Description", "about", "resource", "nodeID", "datatype", "parseType", "ID", "li"}


class _XMLReader:
    """Event-driven RDF/XML reader; keeps a stack of node and property frames."""

    def __init__(self, text: str):
        self.out: list[tuple] = []
        self.stem = _label_stem(text)
        self.stack: list[dict] = []
        self.anon = 0
        self.li: dict[str, int] = {}

    def fresh(self) -> str:
        self.anon += 1
        return f"_:{self.stem}{self.anon}"

    def subject(self, attrs: dict) -> tuple[str, str]:
        """The node that an element describes, and its kind."""
        if _ABOUT in attrs:
            return attrs[_ABOUT], "iri"
        if _NODE_ID in attrs:
            return "_:" + attrs[_NODE_ID], "bnode"
        if _ID in attrs:
            return "#" + attrs[_ID], "iri"
        return self.fresh(), "bnode"

    @staticmethod
    @lru_cache(4096)
    def split(name: str) -> tuple[str, str]:
        ns, sep, local = name.rpartition(" ")
        if not sep:
            raise RDFSyntaxError(f"element {name!r} has no namespace")
        return ns, local

    def emit(self, s, p, o, kind, lang=None, dt=None):
        self.out.append((s, p, o, kind, lang, dt))

    def lang_of(self, attrs: dict) -> str | None:
        lang = attrs.get(_LANG)
        if lang is not None:
            return lang.lower() or None
        return self.stack[-1]["lang"] if self.stack else None

    def node_start(self, name: str, attrs: dict, subject: str | None = None):
        ns, local = self.split(name)
        lang = self.lang_of(attrs)
        if subject is None:
            subject, _ = self.subject(attrs)
        if not (ns == RDF and local == "Description"):
            self.emit(subject, RDF + "type", ns + local, "iri")
        for key, value in attrs.items():
            kns, klocal = self.split(key) if " " in key else ("", key)
            if kns == XML_NS or (kns == RDF and klocal in _RDF_SYNTAX_NAMES) or not kns:
                continue
            if kns == RDF and klocal == "type":
                self.emit(subject, RDF + "type", value, "iri")
            else:
                self.emit(subject, kns + klocal, value, "literal", lang, None)
        self.stack.append({"frame": "node", "subject": subject, "lang": lang})
        return subject

    def prop_start(self, name: str, attrs: dict):
        ns, local = self.split(name)
        parent = self.stack[-1]
        pred = ns + local
        if ns == RDF and local == "li":
            n = self.li.get(parent["subject"], 0) + 1
            self.li[parent["subject"]] = n
            pred = f"{RDF}_{n}"
        lang = self.lang_of(attrs)
        frame = {"frame": "prop", "subject": parent["subject"], "pred": pred, "lang": lang,
                 "text": [], "has_node": False, "datatype": attrs.get(_DATATYPE)}
        if not attrs:
            self.stack.append(frame)
            return
        parse_type = attrs.get(_PARSE_TYPE)
        if parse_type is not None:
            if parse_type != "Resource":
                raise RDFSyntaxError(f"rdf:parseType {parse_type!r} is not supported")
            node = self.fresh()
            self.emit(parent["subject"], pred, node, "bnode")
            frame["has_node"] = True
            self.stack.append(frame)
            self.stack.append({"frame": "node", "subject": node, "lang": lang})
            frame["resource_node"] = True
            return
        if _RESOURCE in attrs or _NODE_ID in attrs:
            if _RESOURCE in attrs:
                obj, kind = attrs[_RESOURCE], "iri"
            else:
                obj, kind = "_:" + attrs[_NODE_ID], "bnode"
            self.emit(parent["subject"], pred, obj, kind)
            frame["has_node"] = True
            extra = {k: v for k, v in attrs.items()
                     if " " in k and self.split(k)[0] not in (XML_NS, RDF)}
            for key, value in extra.items():
                kns, klocal = self.split(key)
                self.emit(obj, kns + klocal, value, "literal", lang, None)
        else:
            extra = {k: v for k, v in attrs.items()
                     if " " in k and self.split(k)[0] not in (XML_NS, RDF)}
            if extra:
                node = self.fresh()
                self.emit(parent["subject"], pred, node, "bnode")
                frame["has_node"] = True
                for key, value in extra.items():
                    kns, klocal = self.split(key)
                    self.emit(node, kns + klocal, value, "literal", lang, None)
        self.stack.append(frame)

    def start(self, name: str, attrs: dict):
        if not self.stack:
            ns, local = self.split(name)
            if ns == RDF and local == "RDF":
                self.stack.append({"frame": "root", "lang": self.lang_of(attrs)})
                return
            self.node_start(name, attrs)
            return
        top = self.stack[-1]
        if top["frame"] == "root":
            self.node_start(name, attrs)
        elif top["frame"] == "node":
            self.prop_start(name, attrs)
        elif top["frame"] == "prop":
            if top["has_node"] or "".join(top["text"]).strip():
                raise RDFSyntaxError("property element holds more than one object")
            top["has_node"] = True
            subject, kind = self.subject(attrs)
            self.emit(top["subject"], top["pred"], subject, kind)
            top["text"] = []
            self.node_start(name, attrs, subject=subject)
        else:
            raise RDFSyntaxError("unexpected element")

    def end(self, name: str):
        frame = self.stack.pop()
        if frame["frame"] == "node" and self.stack and self.stack[-1].get("resource_node"):
            self.stack.pop()
            return
        if frame["frame"] == "prop" and not frame["has_node"]:
            text = "".join(frame["text"])
            lang = frame["lang"] if frame["datatype"] is None else None
            self.emit(frame["subject"], frame["pred"], text, "literal", lang, frame["datatype"])

    def chars(self, data: str):
        if self.stack and self.stack[-1]["frame"] == "prop":
            self.stack[-1]["text"].append(data)
        elif data.strip():
            raise RDFSyntaxError("text outside a property element")


def _refuse_dtd(*_args):
    raise RDFSyntaxError("documents with a DTD are not accepted")


def parse_rdfxml(text: str) -> list[tuple]:
    """Statements of an RDF/XML document in document order."""
    reader = _XMLReader(text)
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.StartDoctypeDeclHandler = _refuse_dtd
    parser.EntityDeclHandler = _refuse_dtd
    parser.StartElementHandler = reader.start
    parser.EndElementHandler = reader.end
    parser.CharacterDataHandler = reader.chars
    parser.buffer_text = True
    try:
        parser.Parse(text, True)
    except expat.ExpatError as err:
        raise RDFSyntaxError(str(err)) from None
    return reader.out


# --------------------------------------------------------------------------- dispatch

PARSERS = {
    "application/rdf+xml": parse_rdfxml,
    "text/turtle": parse_turtle,
    "application/n-triples": parse_ntriples,
}


def parse_document(content: str | None, content_type: str | None):
    """Return ``(statements, None)`` or ``([], (reason, detail))`` for one page."""
    if content is None or not content.strip():
        return [], ("no content", "content is null, empty or blank")
    media = (content_type or "").split(";")[0].strip().lower()
    parser = PARSERS.get(media)
    if parser is None:
        return [], ("parse error", f"unsupported content type {content_type!r}")
    try:
        statements = parser(content)
        if "\\" in content:  # an escape can stand for half a character, which no text can hold
            "".join(str(part) for statement in statements for part in statement).encode()
        return statements, None
    except (RDFSyntaxError, RecursionError, ValueError, OverflowError) as err:
        return [], ("parse error", str(err).encode("ascii", "backslashreplace").decode())
