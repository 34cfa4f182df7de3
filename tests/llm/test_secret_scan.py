"""Tests for detecting literals assigned directly or indirectly to sensitive names. All credentials are fake."""

import random
import time

import pytest

from gapfolio.llm.assignments import lex_assignments
from gapfolio.llm.secret_scan import find_secrets
from tests.llm.corpus import make_docs_df

SECRET_LITERAL_CASES = {
    'db_pwd: str = "s3cret pw!"': {"s3cret pw!": "db_pwd"},
    "const clientSecret = `Tr0ub4dor&3`;": {"Tr0ub4dor&3": "clientSecret"},
    'signingKey := "Zx81-madeUp"': {"Zx81-madeUp": "signingKey"},
    "é 😀 {'Passphrase' => 'correct horse battery'}": {
        "correct horse battery": "Passphrase"
    },
    'config["auth"] = "Basic bWFkZTp1cA=="': {"Basic bWFkZTp1cA==": "auth"},
    "export API_TOKEN=mk_9f8e7d6c # it's a comment": {"mk_9f8e7d6c": "API_TOKEN"},
    "login --password Hunter#22 --user me": {"Hunter#22": "password"},
    '<add key="SmtpPassword" value="Pa$sw0rd" /><secret>k9-Lm2_qq</secret>': {
        "Pa$sw0rd": "SmtpPassword",
        "k9-Lm2_qq": "secret",
    },
    '#define MASTER_KEY "a\\"b-12345"': {'a\\"b-12345': "MASTER_KEY"},
    'dsn = "Server=db;Pwd=Qw3rty!x;Port=5"': {"Qw3rty!x": "Pwd"},
    'a = "Kq7"\nb = "zz-91"\nd = "Kq7zz-91"\nc = a + b\nself.password = c': {
        "Kq7": "password",
        "zz-91": "password",
    },
    'x = "first-V4lue"\nx = "later-V4lue"\nx += "tail"\nsecret = x': {
        "later-V4lue": "secret",
        "tail": "secret",
    },
    'PART=Ab12Cd34\nDB_PASSWORD="${PART}-x9"': {
        "Ab12Cd34": "DB_PASSWORD",
        "-x9": "DB_PASSWORD",
    },
    "$p = 'Ab12Cd34'; $password = $p . 'end';": {
        "Ab12Cd34": "password",
        "end": "password",
    },
    '{"password":\n    "Nx7-line"}\ntoken:\n  "other": "Zz9-none"': {
        "Nx7-line": "password"
    },
    "db:\n  password: |\n    Bl0ck one\n    Bl0ck two\n  user: Me-12345": {
        "Bl0ck one": "password",
        "Bl0ck two": "password",
    },
    "- name: DB_PASSWORD\n  value: Pa1r-made\n- name: HOST\n  value: Db-1.example": {
        "Pa1r-made": "DB_PASSWORD"
    },
    '[{"name": "apiKey", "value": "Js0n-pair"}]': {"Js0n-pair": "apiKey"},
    'char password[] = "C-arr4y"; char secret[16] = "C-s1zed";': {
        "C-arr4y": "password",
        "C-s1zed": "secret",
    },
    "ENV DB_PASSWORD D0cker-file\nENV APP_HOME /Srv/app1": {
        "D0cker-file": "DB_PASSWORD"
    },
    "Authorization: Bearer madeup.t0ken\nThe Bearer of bad news": {
        "madeup.t0ken": "Authorization"
    },
    "url = postgres://user:pw@host/db or https://host:8080/a@b or ftp://me:${PW}@host": {
        "pw": "url.password"
    },
    'password = os.getenv("PW", "Def4ult!")\nx = getenv("SECRET") or "0r-Else!"': {
        "Def4ult!": "password",
        "0r-Else!": "SECRET",
    },
    "x=${DB_PASSWORD:-Sh3ll-def}; define('API_KEY', 'Ph9-made');": {
        "Sh3ll-def": "DB_PASSWORD",
        "Ph9-made": "API_KEY",
    },
    "note: 'tis the password = 'Ap0strophe'": {"Ap0strophe": "password"},
    'password = os.environ["PW"]\ntoken = read_token()\nsecret = settings.SECRET\npwd = new_value': {},
    'password = "${FROM_VAULT}"\ntoken = "<your token>"\nsecret = "********"\napi_key = ""': {},
    'password_file = "/etc/App1/pw"\npublic_key = "AAAAB3Nza1"\nauthor = "Ada King 2"\nmonkey = "Bobo-1234"': {},
    'if password == "Guess-123": pass\nThe secret: nobody knows. max_tokens: 4096': {},
}


@pytest.fixture(scope="module")
def findings(spark):
    return {
        row.text: row.secrets
        for row in find_secrets(
            make_docs_df(spark, enumerate(SECRET_LITERAL_CASES))
        ).collect()
    }


@pytest.mark.parametrize("text", SECRET_LITERAL_CASES)
def test_detects_literals_and_assignment_targets(findings, text):
    actual = {
        text[span.start : span.end]: span.target
        for span in findings[text]
        if span.kind == "literal"
    }
    assert actual == SECRET_LITERAL_CASES[text]


def test_reports_both_base_and_literal_spans(spark):
    (row,) = find_secrets(
        make_docs_df(spark, [(1, f'é token = "{"0a" * 12}"')])
    ).collect()
    assert [span[:3] for span in row.secrets] == [
        ("assign", 2, 35),
        ("hex", 11, 35),
        ("literal", 11, 35),
    ]


def test_adversarial_input_takes_linear_time(spark):
    self_concat_doc = 'a = "Ab1"\n' + "a = a + a\n" * 20_000 + "password = a"
    patterns = [
        "a=",
        '"x="+',
        "a.",
        "-",
        'k="',
        "key ",
        "<a>",
        "a: ",
        "k=`",
        "k=a+",
        "'+k=",
        'a=\\"',
    ]
    docs = [
        self_concat_doc,
        *[f"password {pattern * 100_000}(" for pattern in patterns],
        "key" + " " * 200_000,
    ]
    docs += [
        "key " + 'a=\\"' * 100_000 + ' "x',
        "a_" * 200_000 + "password = " + '"Ab1"+' * 50_000,
    ]
    secrets_by_doc = dict(
        find_secrets(make_docs_df(spark, enumerate(docs)))
        .select("doc_id", "secrets")
        .collect()
    )
    assert [span[:3] for span in secrets_by_doc[0]] == [("literal", 5, 8)]


def test_lexer_takes_linear_time_on_repeated_patterns():
    def time_lexer(text):
        start_time = time.process_time()
        lex_assignments(text)
        return time.process_time() - start_time

    fragments = [
        *"'\"`+=:|.,-\\$({[<>@ \n",
        "k",
        "k=",
        "k: ",
        "${",
        "://",
        'get("k",',
        "k: |\n ",
    ]
    fragments += ["ENV ", '"""', "name=", "value="]
    rng = random.Random(0)
    for pattern in (
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(400)
    ):
        short_secs, long_secs = (
            time_lexer(f"key={pattern * (size // len(pattern))} \"a'b`c")
            for size in (2_000, 32_000)
        )
        assert long_secs < 0.3 + 50 * short_secs, pattern
