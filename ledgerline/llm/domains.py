"""Registered domains of hosts, by the public suffix list."""

from __future__ import annotations

import re
from importlib import resources

ADDRESS = re.compile(r"[\d.]+|\[.*\]")


def suffix_rules() -> frozenset[str]:
    """Rules of the packaged list, with non-Latin labels also as hosts write them."""
    lines = (resources.files("ledgerline.llm") / "data" / "public_suffix_list.dat").read_text(encoding="utf-8").splitlines()
    rules = {line.split()[0] for line in lines if line.strip() and not line.startswith("//")}
    return frozenset(rules | {".".join(_ascii(label) for label in rule.split(".")) for rule in rules})


def _ascii(label: str) -> str:
    return label if label.isascii() else "xn--" + label.encode("punycode").decode()


def domain_and_suffix(host: str, rules: frozenset[str]) -> tuple[str, str]:
    """Registered domain of a lower-case host, and the public suffix it is
    registered under. A host that is a suffix itself is its own domain. An IP
    address stays whole and has no suffix.
    """
    if ADDRESS.fullmatch(host):
        return host, ""
    labels = host.split(".")
    for at in range(len(labels)):
        name, above = ".".join(labels[at:]), ".".join(labels[at + 1 :])
        if "!" + name in rules:
            at += 1
            break
        if name in rules or (above and "*." + above in rules):
            break
    return ".".join(labels[max(at - 1, 0) :]), ".".join(labels[at:])
