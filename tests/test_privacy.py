"""Tests for PII masking and redaction. All names, addresses and numbers are synthetic."""

import re
import time

import pytest

from tests.support import (
    read_input_rows,
    make_ledger_rows,
    read_output_table,
    collect_sorted_tuples,
)
from trunkline.functions.cues import Cues
from trunkline.plans import conversations


def is_adjacent_to_digit(text, start, end):
    return re.search("[0-9]", text[max(start - 1, 0) : start] + text[end : end + 1])


def mask_by_brute_force(text):
    """Mask PII by exhaustive leftmost-longest matching and return the text with a count per PII type."""
    if text is None:
        return (None, 0, 0, 0)
    masking_rules = [
        ("[EMAIL]", r"[\w.%+-]+@[a-zA-Z\d-]+(\.[a-zA-Z\d-]+)+", False),
        ("[CARD]", r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}", True),
        ("[PHONE]", r"\d{3}[ .-]?\d{3}[ .-]?\d{4}", True),
    ]
    counts = []
    for placeholder, regex, needs_digit_boundary in masking_rules:
        pattern, parts, start = re.compile(regex, re.ASCII), [], 0
        while start < len(text):
            candidate_ends = (
                range(len(text), start, -1) if pattern.match(text, start) else ()
            )
            match_ends = (
                end for end in candidate_ends if pattern.fullmatch(text, start, end)
            )
            end = next(
                (
                    end
                    for end in match_ends
                    if not (
                        needs_digit_boundary and is_adjacent_to_digit(text, start, end)
                    )
                ),
                None,
            )
            parts.append(placeholder if end else text[start])
            start = end or start + 1
        text = "".join(parts)
        counts.append(parts.count(placeholder))
    return (text, *counts)


def get_latest_transcripts(data_dir):
    rows = sorted(
        read_input_rows(data_dir, "raw_transcriptions"),
        key=lambda row: row["ingestion_timestamp"],
    )
    return dict(
        sorted({row["job_name"]: row["transcript_text"] for row in rows}.items())
    )


def test_masking_matches_brute_force_reference(spark, data, test_data):
    edge_cases = [
        "a@b.example_c@d.example",
        "a@b@c.example.",
        "é.x@y.example é",
        "x@nodot",
        "2025550123@a.example",
        "a@b..example",
        "4000 0000-00000002",
        "40000000000000021",
        "4000 0000 0000 0002 0000",
        "1 4000 0000 0000 0002",
        "4000  0000 0000 0002",
        "202.555-0123",
        "12025550123",
        "202 555 01234",
        "202-555-0123-202-555-0124",
        "٢٠٢5550123",
        "",
        None,
    ]
    for data_dir in (
        data.fill(raw_transcriptions=make_ledger_rows(transcript_text=edge_cases)),
        str(test_data / "sf0.01"),
    ):
        expected = [
            (job, *mask_by_brute_force(text))
            for job, text in get_latest_transcripts(data_dir).items()
        ]
        assert (
            collect_sorted_tuples(conversations.transcript_pii_masking(spark, data_dir))
            == expected
        )


def test_masked_table_excludes_unmasked_columns(spark, awkward, output):
    masked_df = conversations.transcript_pii_masking(spark, awkward, output=output)
    assert read_output_table(masked_df, output, "masked_transcripts").columns == [
        "job_name",
        "masked_text",
        "emails",
        "cards",
        "phones",
    ]


@pytest.mark.parametrize(
    "job",
    [conversations.transcript_pii_masking, conversations.transcript_name_redaction],
)
def test_long_texts_are_fully_processed_within_time_limit(spark, data, job):
    fillers = [
        "a" * 300_000,
        "a@" + "b." * 150_000,
        "7" * 300_000,
        "Aa " * 100_000,
        "A-" * 150_000,
        "A'" * 150_000,
        "請" * 300_000,
        "請 " * 150_000,
        "1 " + "aa " * 100_000,
        "Via " * 75_000,
        "로" * 300_000,
    ]
    texts = [f"{filler} . My name is Orla, write to o@p.example" for filler in fillers]
    started_at = time.monotonic()
    rows = collect_sorted_tuples(
        job(
            spark, data.fill(raw_transcriptions=make_ledger_rows(transcript_text=texts))
        )
    )
    assert all(
        row[1].endswith(
            ("is Orla, write to [EMAIL]", "is [NAME], write to o@p.example")
        )
        for row in rows
    )
    assert time.monotonic() - started_at < 30


def run_redaction(spark, data, texts):
    result_df = conversations.transcript_name_redaction(
        spark, data.fill(raw_transcriptions=make_ledger_rows(transcript_text=texts))
    )
    return [row[1:] for row in collect_sorted_tuples(result_df)]


def test_redacts_cued_names_and_addresses_in_multiple_languages(spark, data):
    cases = {
        "Hello, this is Orla at the Zipnet desk.": (
            "Hello, this is [NAME] at the Zipnet desk.",
            1,
            0,
        ),
        "Good day, Hulöven speaking, what can I do?": (
            "Good day, [NAME] speaking, what can I do?",
            1,
            0,
        ),
        "It's under Ivo O'Tarn-Lee, 17 Keveby-on-Sea Lane.": (
            "It's under [NAME], [ADDRESS].",
            1,
            1,
        ),
        "This is Dr. Quill and Mrs Vane's line is down.": (
            "This is Dr. [NAME] and Mrs [NAME]'s line is down.",
            2,
            0,
        ),
        "My name is Pim I think.": ("My name is [NAME] I think.", 1, 0),
        "Me llamo Ána de la Vez, calle del Olmo 12.": (
            "Me llamo [NAME], [ADDRESS].",
            1,
            1,
        ),
        "Ich heiße Jorö Sovur, Ulmenstraße 4a oder Breiter Weg 9.": (
            "Ich heiße [NAME], [ADDRESS] oder [ADDRESS].",
            1,
            2,
        ),
        "Je m’appelle Élo, 3 rue des Ormes.": ("Je m’appelle [NAME], [ADDRESS].", 1, 1),
        "はい、 山野 花 と 申します。 桜町 2 丁目 3 番 です。": (
            "はい、 [NAME] と 申します。 [ADDRESS] です。",
            1,
            1,
        ),
        "This is wrong. Bitte die Zipnet Box 26 Sekunden ausschalten.": (
            "This is wrong. Bitte die Zipnet Box 26 Sekunden ausschalten.",
            0,
            0,
        ),
        "": ("", 0, 0),
        None: (None, 0, 0),
    }
    assert run_redaction(spark, data, list(cases)) == list(cases.values())


def test_names_are_learned_across_calls_and_languages(spark, data):
    texts = [
        "My name is Orla Venn. Yes, Venn.",
        "Hier spricht Orla.",
        "Dzień dobry, tu Orla z Orlando.",
        "はい、Orlaです。",
        "This is Zipnet.",
        "Zipnet is slow.",
        "I like Zipnet.",
    ]
    assert [text for text, _, _ in run_redaction(spark, data, texts)] == [
        "My name is [NAME]. Yes, [NAME].",
        "Hier spricht [NAME].",
        "Dzień dobry, tu [NAME] z Orlando.",
        "はい、[NAME]です。",
        "This is [NAME].",
        "Zipnet is slow.",
        "I like Zipnet.",
    ]


def test_redacts_lowercase_non_latin_and_long_names(spark, data):
    cases = {
        "Hi, I'm Sarah Connor, I live on Baker Street.": "Hi, I'm [NAME], I live on [ADDRESS].",
        "my name is john smith, 12 elm street. yes, smith": "my name is [NAME], [ADDRESS]. yes, [NAME]",
        "Меня зовут Иван Петров, улица Ленина 5.": "Меня зовут [NAME], [ADDRESS].",
        "我叫王小明，住在中山路25号。请找王小明。": "我叫[NAME]，住在[ADDRESS]。请找[NAME]。",
        "제 이름은 김민수입니다.": "제 이름은 [NAME]입니다.",
        "Abito in Via Roma 12.": "Abito in [ADDRESS].",
        "My name is Ana Maria Luisa Garcia Lopez.": "My name is [NAME].",
        "It is 1234567 Great Old North West Mill Road.": "It is [ADDRESS].",
    }
    assert [text for text, _, _ in run_redaction(spark, data, list(cases))] == list(
        cases.values()
    )


def test_name_is_redacted_despite_many_uncued_mentions(spark, data):
    texts = ["My name is Orla.", *["Ask Orla."] * 20]
    assert {text for text, _, _ in run_redaction(spark, data, texts)} == {
        "My name is [NAME].",
        "Ask [NAME].",
    }


def test_custom_cues_support_additional_languages(spark, data):
    data_dir = data.fill(
        raw_transcriptions=make_ledger_rows(transcript_text=["Nimeni on Aino Virta."])
    )
    result_df = conversations.transcript_name_redaction(
        spark, data_dir, cues=Cues(introductions=("nimeni on",), hints=())
    )
    assert collect_sorted_tuples(result_df, "redacted_text") == [("Nimeni on [NAME].",)]


def test_redaction_error_rates_on_independently_written_sentences(spark, data):
    # Synthetic sentences, written independently of the patterns. Braces mark PII; several have no cue at all.
    annotated_texts = [
        "Good morning, my name's {Tobiah Wrenfield} and my router is dead.",
        "uh yeah my name is {priya raman} and i moved to {48 birch hill road} last week",
        "You are speaking with {Maeve}, how can I help?",
        "Could you tell Mr. {Okonkwo-Bell} that the engineer comes on Monday?",
        "Please send it to {7b Larkspur Close}, not to the office.",
        "The account belongs to my sister, {Hedda Lunt}.",
        "Guten Tag, mein Name ist {Jorinde von Ahlen}, ich wohne im {Amselweg 14}.",
        "Frau {Öztürk} hat die Rechnung schon bezahlt.",
        "Bonjour, je suis {Maëlle Kervadec}, j'habite au {21 chemin du Moulin}.",
        "Buenas, soy {Iker Zubiaurre} y vivo en la {avenida de la Paz 230}.",
        "Olá, me chamo {Tiago dos Reis}, moro na {rua Aurora, 77}.",
        "Goedemiddag, ik heet {Femke}, {Lindelaan 3}.",
        "Dzień dobry, nazywam się {Zofia Wrona}, {ulica Polna 8}.",
        "Γεια σας, με λένε {Νίκο Παππά}.",
        "مرحبا، اسمي {ليلى حداد}",
        "नमस्ते, मेरा नाम {अनिल वर्मा} है।",
        "私の名前は{佐藤健}です。",
        "주소는 {세종대로 110}입니다.",
        "Merhaba, ben {Deniz Aksoy}.",
        "My name is not on the bill, and this is the third time.",
        "I'm sorry, I am calling about the 2 boxes down the road.",
        "The Fibre Plus plan costs 30 a month from January.",
        "Send it via email within 5 days, any way you like.",
        "Der Techniker kommt am Montag um 9 Uhr.",
        "La factura de marzo subió 12 euros.",
        "我的网络在家里很慢。",
    ]
    redacted_texts = [
        text
        for text, _, _ in run_redaction(
            spark, data, [re.sub("[{}]", "", text) for text in annotated_texts]
        )
    ]
    pairs = list(zip(annotated_texts, redacted_texts, strict=True))
    false_negatives = [
        any(
            redacted.count(word) > re.sub("{.*?}", "", text).count(word)
            for word in span.split()
        )
        for text, redacted in pairs
        for span in re.findall("{(.*?)}", text)
    ]
    false_positives = [
        part not in redacted
        for text, redacted in pairs
        for part in re.split("{.*?}", text)
    ]
    assert sum(false_negatives) <= 0.1 * len(false_negatives)
    assert sum(false_positives) <= 0.02 * len(false_positives)


def test_redacts_all_introduced_names_and_addresses_in_sample_calls(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    name_pattern = (
        r"(?<=this is )\w+(?= at)|\w+(?= speaking)|(?<=spricht )\w+|(?<=atiende )\w+"
        r"|(?<=It's under )[^,]+|(?<=heiße )[^.]+"
    )
    expected = [
        (
            job,
            text
            and re.sub(
                r"\d+ \S+ Lane", "[ADDRESS]", re.sub(name_pattern, "[NAME]", text)
            ),
        )
        for job, text in get_latest_transcripts(data_dir).items()
    ]
    result_df = conversations.transcript_name_redaction(spark, data_dir)
    assert collect_sorted_tuples(result_df, "job_name", "redacted_text") == expected


def test_anonymisation_applies_masking_and_redaction(spark, data):
    texts = [
        "It's under Orla Venn, 4 Elm Road. Orla.Venn@post.example, 202 555 0123. Thanks, Orla.",
        None,
    ]
    data_dir = data.fill(raw_transcriptions=make_ledger_rows(transcript_text=texts))
    result_df = conversations.transcript_anonymisation(spark, data_dir)
    assert collect_sorted_tuples(
        result_df, "redacted_text", "names", "addresses", "emails", "cards", "phones"
    ) == [
        (None, 0, 0, 0, 0, 0),
        (
            "It's under [NAME], [ADDRESS]. [EMAIL], [PHONE]. Thanks, [NAME].",
            2,
            1,
            1,
            0,
            1,
        ),
    ]
