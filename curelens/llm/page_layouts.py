"""Made-up page layouts with known main text, to train the block labeller on."""

from __future__ import annotations

import numpy as np

from curelens.llm.html_blocks import Block

#: For each part of a page besides its main text: elements, words of class names, and words
#: that its text tends to have.
PARTS = {
    "menu": ("nav div ul header", "nav menu navbar navigation breadcrumbs breadcrumb topnav tabs links toc pagination pager skip",
             "home about contact menu news products services blog next previous skip content more sitemap"),
    "header": ("header div", "header masthead banner logo topbar branding site-header site-title tagline hero",
               "welcome home official site login register language daily"),
    "footer": ("footer div", "footer copyright colophon site-footer legal bottom imprint page-footer credits",
               "copyright rights reserved privacy terms policy imprint contact © · 2024 powered by"),
    "sidebar": ("aside div section", "sidebar widget related recommended popular trending side rail more-stories teaser right-column archive",
                "related popular recent posts read more trending categories archive tags also like most"),
    "notice": ("div section dialog p", "cookie notice consent gdpr alert banner popup modal newsletter paywall message announcement disclaimer warning",
               "cookies we use accept decline settings consent subscribe newsletter experience browser javascript enable notice"),
    "advert": ("div aside ins section", "ad ads advert advertisement sponsored promo promoted adsbox banner-ad commercial sponsor",
               "advertisement sponsored buy now offer sale discount free shipping deal order today"),
    "form": ("form div fieldset", "form search login signup subscribe contact-form search-form comment-form input field",
             "search email name password submit send sign up subscribe your message required enter"),
    "comments": ("div section ol ul", "comments comment commentlist discussion replies responses reply comment-list thread disqus feedback reader-comments",
                 "comment comments reply says said thanks great i agree you posted ago likes report user"),
    "share": ("div ul", "share social sharing follow tags buttons social-links like", "share tweet facebook email print follow us pin save"),
}
MAIN = "content post entry story article article-body main main-content post-content text body copy page-content entry-content single hentry prose"
INNER = {"menu": "li a span", "header": "div p h1 span", "footer": "p div li span", "sidebar": "li h3 p div h2 a", "notice": "p div button h4",
         "advert": "p div span h4", "form": "label button option legend div p", "comments": "p div li h3 h4 cite", "share": "li span div button"}
#: Parts that readers and editors write in whole sentences.
WORDY = {"comments": 30, "advert": 14, "notice": 18, "sidebar": 12, "footer": 10}
WRAPPERS = "page wrapper container site layout row col grid outer inner root app"


class Layouts:
    """Random pages as lists of blocks with a label: 1 for main text."""

    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)
        syllables = [a + b for a in "b d f g h k l m n p r s t v th sch é ä ñ".split() for b in "a e i o u en er tion ung é".split()]
        self.words = ["".join(syllables[i] for i in self.random.integers(len(syllables), size=size)) for size in self.random.integers(1, 4, 4000)]

    def pick(self, words: str) -> str:
        choices = words.split()
        return choices[self.random.integers(len(choices))]

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def sentence(self, length: float, known: str = "") -> str:
        words = [self.words[i] for i in self.random.integers(len(self.words), size=max(1, int(self.random.gamma(2, length / 2))))]
        if known and self.chance(0.6):
            for _ in range(1 + len(words) // 3):
                words[self.random.integers(len(words))] = self.pick(known)
        text = " ".join(words)
        return text[:1].upper() + text[1:] + ("." if len(words) > 4 else "")

    def prose(self, length: float) -> str:
        """Text of an article, now and then in capitals, with signs, figures or stuck on a word."""
        text = self.sentence(length)
        if self.chance(0.15):
            words, odd = text.split(), self.random.integers(5)
            sign = self.pick("!! *** $$$ | %%% ### &&& ? ...")
            text = (text.upper(), (sign + " ").join(words) + sign, " ".join(words[:1] * len(words)),
                    " ".join(str(self.random.integers(10**6)) if i % 2 else w for i, w in enumerate(words)), (sign + " ").join(words).upper())[odd]
        return text

    def names(self, words: str, plain: bool) -> str:
        """A class name; on some pages these say nothing."""
        if plain or self.chance(0.15):
            return "" if self.chance(0.5) else "c" + str(self.random.integers(1000))
        return self.pick(words) + (" " + self.pick(words + " " + WRAPPERS) if self.chance(0.3) else "")

    def nested(self, path: tuple) -> tuple:
        """The path with many more elements that say nothing, on some pages."""
        if self.deep:
            for _ in range(self.random.integers(1, 20)):
                path = (*path, (self.pick("div div div section"), self.names(WRAPPERS + " " + " ".join(self.words[:200]), False)))
        return path

    def part(self, kind: str, around: tuple, plain: bool) -> list[tuple[Block, int]]:
        tags, classes, known = PARTS[kind]
        tag = self.pick(tags)
        # A bare div is only told from the main text by its name or its place.
        path = (*around, (tag, self.names(classes, plain and tag not in ("div", "section", "ul", "ol", "p"))))
        path = self.nested(path)
        length = WORDY.get(kind, 2) if self.chance(0.7) else 2
        made = []
        for _ in range(self.random.integers(1, 9 if kind in ("menu", "comments", "sidebar") else 4)):
            text = self.sentence(length, known)
            inner = () if self.chance(0.3) else ((self.pick(INNER[kind]), self.names(classes, True)),)
            made.append((Block(path + inner, text, len(text) if kind in ("menu", "share") and self.chance(0.9) else 0), 0))
        return made

    def main(self, around: tuple, plain: bool) -> list[tuple[Block, int]]:
        tag = self.pick("article article article main div div section")
        path = around if self.chance(0.06) else (*around, (tag, self.names(MAIN, plain) if tag == "div" or self.chance(0.4) else ""))
        if self.chance(0.25):
            path = (*path, ("div", self.names(MAIN, plain)))
        path = self.nested(path)
        made = []
        if self.chance(0.85):
            top = (*path, ("header", self.names("entry-header post-header title", plain))) if self.chance(0.15) else path
            made.append((Block((*top, (self.pick("h1 h1 h1 h2"), self.names("title headline entry-title", True))), self.prose(8), 0), 1))
        for _ in range(self.random.integers(1, 14)):
            inner = self.pick("p p p p p p p p h2 h3 li blockquote pre td figcaption div")
            length = 5 if inner in ("h2", "h3", "td") else (3, 15, 40, 80)[self.random.integers(4)]
            text = self.prose(length)
            made.append((Block((*path, (inner, "")), text, int(len(text) * self.random.random() * 0.3) if self.chance(0.2) else 0), 1))
            if self.chance(0.05):
                made += self.part(self.pick("advert sidebar form share notice"), path, False)
        for kind in ("share", "comments", "footer"):
            if self.chance(0.12):
                made += self.part(kind, path, False)
        return made

    def page(self) -> list[tuple[Block, int]]:
        plain, self.deep = self.chance(0.1), self.chance(0.2)
        if self.chance(0.06):  # a fragment that is nothing but text
            path = (("html", ""), ("body", ""), ("p", ""))[self.random.integers(4):]
            return [(Block(path, self.prose(40), 0), 1) for _ in range(self.random.integers(1, 5))]
        around: tuple = (("html", ""), ("body", ""))
        for _ in range(self.random.integers(0, 3)):
            around = (*around, ("div", self.names(WRAPPERS, plain)))
        around = self.nested(around)
        made = []
        for kind in ("notice", "header", "menu", "advert", "form", "sidebar"):
            if self.chance({"menu": 0.8, "header": 0.5}.get(kind, 0.25)):
                made += self.part(kind, around, plain)
        made += self.main(around, plain)
        for kind in ("share", "comments", "sidebar", "advert", "form", "menu", "notice", "footer"):
            if self.chance({"footer": 0.8, "comments": 0.35, "sidebar": 0.35}.get(kind, 0.15)):
                made += self.part(kind, around, plain)
        return made
