"""Finding product cards in saved catalog listing pages.

A small streaming HTML reader over the standard library's ``html.parser``; it is called
once per page inside Arrow-batched Spark tasks (see ``kassa.operators.catalog``).

Matching rules:

* a card is a ``div`` whose class attribute is exactly
  ``catalog-product ui-button-widget`` (any further class, such as ``promo``, is no card);
* the title is the card's first ``a`` whose class attribute is exactly
  ``catalog-product__name ui-link ui-link_black``;
* the price is the card's first ``div`` having ``product-buy__price`` among its classes
  (``product-buy__price-wrap`` is a different class).

Text includes descendants with entities decoded and is never trimmed.
"""

from __future__ import annotations

from html.parser import HTMLParser

CARD_CLASS = "catalog-product ui-button-widget"
TITLE_CLASS = "catalog-product__name ui-link ui-link_black"
PRICE_CLASS = "product-buy__price"

# Elements that never have content or a closing tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _Part:
    """The text of one element, collected until the element ends."""

    def __init__(self, depth: int) -> None:
        self.depth: int | None = depth
        self.text: list[str] = []


class _Card:
    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.title: _Part | None = None
        self.price: _Part | None = None

    def row(self) -> list[str | None]:
        return [None if part is None else "".join(part.text) for part in (self.title, self.price)]


class _CardReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.cards: list[_Card] = []
        # Cards may lie in cards; each takes its own first title and price.
        self._open: list[_Card] = []
        self._stack: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        self._stack.append(tag)
        depth = len(self._stack)
        cls = dict(attrs).get("class") or ""
        for card in self._open:
            if tag == "a" and cls == TITLE_CLASS and card.title is None:
                card.title = _Part(depth)
            if tag == "div" and PRICE_CLASS in cls.split() and card.price is None:
                card.price = _Part(depth)
        if tag == "div" and cls == CARD_CLASS:
            card = _Card(depth)
            self.cards.append(card)
            self._open.append(card)

    def handle_startendtag(self, tag, attrs):
        return

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS or tag not in self._stack:
            return
        # Close the innermost open element of this name, and anything left open inside it.
        while self._stack:
            depth = len(self._stack)
            top = self._stack.pop()
            self._close(depth)
            if top == tag:
                break

    def _parts(self) -> list[_Part]:
        return [part for card in self._open for part in (card.title, card.price) if part is not None]

    def _close(self, depth: int) -> None:
        for part in self._parts():
            if part.depth == depth:
                part.depth = None
        self._open = [card for card in self._open if card.depth != depth]

    def handle_data(self, data):
        for part in self._parts():
            if part.depth is not None:
                part.text.append(data)

    def finish(self) -> list[list[str | None]]:
        self.close()
        return [card.row() for card in self.cards]


def find_cards(html: str) -> list[list[str | None]]:
    """``[raw_name, raw_price]`` of every card of one page, in document order."""
    reader = _CardReader()
    reader.feed(html)
    return reader.finish()
