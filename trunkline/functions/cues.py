"""Cue phrases for detecting personal names and street addresses in transcripts."""

from dataclasses import dataclass


def _split_phrases(*phrase_lists: str) -> tuple[str, ...]:
    return tuple(phrase for phrases in phrase_lists for phrase in phrases.split(", "))


@dataclass(frozen=True)
class Cues:
    """Case-insensitive cue phrases, grouped by language. Override a field to add a language."""

    # Text after these is always treated as a name, even in lowercase or in a caseless script.
    introductions: tuple[str, ...] = _split_phrases(
        "my name is, my name's, my surname is, my last name is, my first name is",
        "me llamo, mi nombre es",
        "ich heiße, ich heisse, mein name ist",
        "je m'appelle, mon nom est",
        "mi chiamo, il mio nome è",
        "meu nome é, me chamo, chamo-me",
        "mijn naam is, ik heet",
        "nazywam się, mam na imię",
        "jag heter",
        "benim adım",
        "меня зовут, моё имя, моя фамилия",
        "мене звати",
        "με λένε, ονομάζομαι",
        "اسمي",
        "שמי, קוראים לי",
        "मेरा नाम",
    )
    # Text after these, or after a title, is an unambiguous name if it is capitalised.
    identifications: tuple[str, ...] = _split_phrases(
        "it's under, in the name of",
        "le atiende, le habla, a nombre de",
        "hier spricht, auf den namen",
        "au nom de",
    )
    titles: tuple[str, ...] = _split_phrases(
        "miss, mister, doctor",
        "señor, señora",
        "herr, herrn, frau",
        "monsieur, madame",
        "signor, signora",
        "senhor, senhora",
        "господин, госпожа",
    )
    # Abbreviated titles, optionally followed by a full stop.
    short_titles: tuple[str, ...] = _split_phrases("mr, mrs, ms, dr", "sr, sra")
    # Capitalised words after a hint or before a sign-off are ambiguous: they could also be a company or a place.
    hints: tuple[str, ...] = _split_phrases(
        "this is, I'm, I am, speaking with, speaking to", "soy", "je suis", "sono"
    )
    sign_offs: tuple[str, ...] = _split_phrases(
        "speaking", "al habla", "am apparat", "à l'appareil"
    )
    # Japanese, Chinese and Korean cues that directly precede or follow the name without a space.
    joined_introductions: tuple[str, ...] = _split_phrases(
        "名前は", "我叫, 我的名字是, 我姓", "이름은, 성함은"
    )
    joined_sign_offs: tuple[str, ...] = _split_phrases("と申します, と言います")
    name_endings: tuple[str, ...] = _split_phrases(
        "住在, 我", "입니다, 이에요, 예요, 이고, 이라고, 라고"
    )

    # Street types that follow the street name, precede it, or attach to it as a suffix.
    streets_after: tuple[str, ...] = _split_phrases(
        "street, road, lane, avenue, boulevard, terrace"
    )
    streets_before: tuple[str, ...] = _split_phrases(
        "calle, avenida, paseo, plaza, camino",
        "rue, avenue, chemin, boulevard",
        "via, viale, corso, piazza",
        "rua",
        "ulica, ulicy",
        "улица, улице, проспект, проспекте",
    )
    street_endings: tuple[str, ...] = _split_phrases(
        "straße, strasse, weg, allee, gasse, platz", "straat, laan", "gatan"
    )
    joined_street_endings: tuple[str, ...] = _split_phrases(
        "路, 街, 大道, 巷", "로, 길"
    )
    # Ambiguous street types, matched only when capitalised and accompanied by a house number.
    doubtful_streets_after: tuple[str, ...] = _split_phrases(
        "drive, way, court, place, close, square"
    )

    # Stop words that terminate a lowercase name and are never learned as names.
    common_words: tuple[str, ...] = _split_phrases(
        "a, about, also, an, and, are, as, at, because, but, by, calling, can, could, do, down, for, from, here, how",
        "i, if, in, is, it, just, me, misspelled, my, no, not, of, off, on, or, please, so, speaking, spelled, still",
        "thank, thanks, that, the, this, to, up, was, we, what, when, with, wrong, yes, you, your",
        "con, de, del, el, en, la, mi, para, pero, por, que, quiero, y, yo",
        "aber, aus, das, der, die, falsch, ich, mein, nicht, und, van, von",
        "et, j, je, le, mais, mon, pour",
        "da, di, e, eu, ik, io, ma, och, ve",
        "а, и, из, у, я",
        "και",
        "أنا, من, وأنا",
        "ואני",
        "और, है",
    )


DEFAULT_CUES = Cues()
