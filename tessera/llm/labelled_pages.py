"""Pages labelled for training the main-text model.

All pages are invented for this purpose. ``data-main="1"`` marks an element as main
content and ``data-main="0"`` as something else; other elements take the label of the
element around them, and a page starts outside the main content.
"""

PARAGRAPH = "The council met on Monday to discuss the new bridge, and after a long debate it agreed to start work in spring."
SHORT = "Work starts in spring, she said."
_HEAD = '<html><head><meta charset="utf-8"><title>The bridge is coming</title><link rel="x"></head><body>'
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li><li><a href="/c">Contact</a></li></ul>'
_TEXT = (
    f'<h1>The bridge is coming</h1><p>{PARAGRAPH}</p><p><b>{SHORT}</b><br>{PARAGRAPH}</p><h2>What it costs</h2>'
    f'<p>{PARAGRAPH} <a href="/x">Read the plan</a>, <em>page two</em>.</p><ul><li>{SHORT}</li><li>{PARAGRAPH}</li></ul>'
    f'<blockquote><p>{SHORT}</p></blockquote><table><tr><th>Year</th><td>Cost of the bridge</td></tr></table>'
    f'<figure><img src="b"><figcaption>{SHORT}</figcaption></figure><pre>x = 1</pre><p>{SHORT}</p><p>No.</p>'
)
_FORM = '<form action="/s"><label>Your mail</label><input name="q"><select><option>One</option></select><button>Send</button></form>'
_REMARKS = f'<h3>3 comments</h3><ol><li><p>{SHORT}</p></li><li><div><b>Ann</b><p>{PARAGRAPH}</p></div></li></ol>{_FORM}'
#: Headings and links of comment blocks, whatever their elements are called.
_REMARK_HEADS = ("Comments", "3 comments", "12 replies", "Leave a comment", "Join the discussion", "What readers say")
_REMARK_LINKS = ('<a href="#r">Reply</a>', "<button>Reply</button>", '<a href="#r">Like</a> <a href="#s">Report</a>')

#: Words in class or id attributes of elements that hold no main content, and of those that do.
OTHER_NAMES = (
    "nav menu navbar navigation breadcrumb breadcrumbs header masthead topbar footer bottom copyright sidebar side widget related "
    "recommended popular trending ad ads advert adverts advertisement banner sponsor sponsored promo promotion cookie cookies consent notice "
    "notification alert gdpr popup modal overlay newsletter subscribe signup login search form share sharing social comments comment "
    "discussion respond replies disqus pagination pager tags toolbar disclaimer legal privacy"
)
MAIN_NAMES = "content main article post entry story body text article-body post-content entry-content story-body main-content page-content"


def _pages() -> list[str]:
    main = [
        f'<article data-main="1">{_TEXT}</article>',
        f'<main data-main="1">{_TEXT}</main>',
        f'<main><article data-main="1"><header>{SHORT}</header>{_TEXT}</article></main>',
        f'<section data-main="1"><div>{_TEXT}</div></section>',
        *[f'<div class="{name}" data-main="1"><div>{_TEXT}</div></div>' for name in MAIN_NAMES.split()],
        *[f'<article data-main="1"><p>{text}</p></article>' for text in (SHORT, PARAGRAPH)],
    ]
    others = [
        *[f'<{tag} data-main="0">{_MENU}<p>{SHORT}</p></{tag}>' for tag in ("nav", "header", "footer", "aside")],
        f'<footer data-main="0">{PARAGRAPH}</footer><nav data-main="0">{_MENU}</nav><aside data-main="0"><p>{PARAGRAPH}</p></aside>',
        f'<div data-main="0">{_FORM}</div>{_FORM}',
        *[f'<header data-main="0"><h1>Daily</h1>{more}</header>' for more in ("", _MENU, "<p>News since 1901</p>", "")],
        *[
            f'<{tag} {key}="{name}" data-main="0">{inside}</{tag}>'
            for name in OTHER_NAMES.split()
            for tag, key, inside in (("div", "class", PARAGRAPH), ("section", "id", _REMARKS), ("div", "class", f"<p>{PARAGRAPH}</p>"), ("p", "class", SHORT))
        ],
    ]
    for number, head in enumerate(_REMARK_HEADS):
        for link in _REMARK_LINKS:
            one = f"<b>Ann</b><p>{PARAGRAPH}</p>{link}"
            others += [
                f'<div data-main="0"><h3>{head}</h3><div>{one}</div><div>{one}</div></div>',
                f'<section data-main="0"><h2>{head}</h2><ul><li><span>Ann</span><p>{SHORT}</p>{link}</li><li>{one}</li></ul></section>',
            ]
    pages = []
    for number, other in enumerate(others):
        inner = main[number % len(main)]
        after = others[(number * 7 + 3) % len(others)]
        if number % 3 < 2 or number < 8:  # also inside the content, as adverts and comments often are
            inner = inner.replace("<h2>", other + "<h2>", 1)
        pages.append(f'{_HEAD}<nav data-main="0">{_MENU}</nav>{other}{inner}{after}<footer data-main="0"><p>{SHORT}</p></footer></body></html>')
    # Pages without a container for the article: all of the body, or a cell of a layout table.
    paragraphs = "".join(f"<p>{PARAGRAPH}</p>" for _ in range(3))
    bodies = [_TEXT, paragraphs, f"<h1>The bridge is coming</h1>{paragraphs}", f"<p>{PARAGRAPH}</p>", PARAGRAPH, f"<div>{_TEXT}</div>"]
    menu, foot = f'<nav data-main="0">{_MENU}</nav>', f'<footer data-main="0"><p>{SHORT}</p></footer>'
    for number, other in enumerate(others):
        text = bodies[number % len(bodies)]
        pages.append(f'{_HEAD[:-1]} data-main="1">{menu if number % 2 else ""}{text}{other}{foot if number % 2 else ""}</body></html>')
        if number % 4 == 0:
            cells = f'<td data-main="0">{_MENU}</td><td data-main="1">{text}</td>' if number % 8 else f'<td data-main="1">{text}</td>'
            pages.append(f"{_HEAD}<table><tr>{cells}</tr></table></body></html>")
    return [*pages, f'<p data-main="1">{PARAGRAPH}</p><p data-main="1">{PARAGRAPH}</p>']


LABELLED_PAGES = _pages()
