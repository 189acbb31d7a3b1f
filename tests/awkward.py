"""Synthetic edge-case data: blanks, ties, huge and non-finite numbers, non-Latin text and duplicated feed rows."""

from __future__ import annotations

import math

from tests.support import BLANK_TEXTS, SourceTables, make_form_pdf, make_upload_row

EDGE_CASE_UPLOADS = {
    "fins/1/a.pdf": make_form_pdf(
        "PRODUCT NAME: Élan | Type: Secured Card",
        ("APR", "3% – 4.5% – 9%"),
        "Minimum Income: none",
    ),
    "fins/2/a.pdf": make_form_pdf(
        "Product Name: Inverted",
        "APR: 9%-3%",
        "Maximum Amount: up to $1,200",
        "•  Free  ",
    ),
    "gaming/1/a.pdf": make_form_pdf(
        "Player ID:", "Account Age: about 3", "I am sorry • truly"
    ),
    "gaming/1/b.pdf": make_form_pdf(
        ("player id", "P1"),
        "Account Age: 12 years",
        "My account was stolen",
        "• a receipt",
    ),
    "dnb/1/a.pdf": make_form_pdf(
        "Company: A | B",
        "In the retail",
        "sector with 1,200",
        "employees after series",
        "b",
    ),
    "dnb/1/b.pdf": make_form_pdf("?"),
    "telco/1/a.pdf": make_form_pdf("NPS Score: -1/10", "Follow-up Required: NOT NOW"),
    "telco/1/b.pdf": make_form_pdf(
        ("Customer ID", "C1"),
        ("NPS Score", "11"),
        "Follow-up Required: maybe",
        "refund fee",
    ),
    "telco/1/c.pdf": make_form_pdf("..."),
    "mfg/1/a.pdf": make_form_pdf(
        "Severity: CRITICAL",
        "Component Batch: lot 2024 17",
        "Downtime (hours): 0 or so",
    ),
    "mfg/1/b.pdf": make_form_pdf(
        "Severity: unknown", "Downtime (hours): two", ("Supplier", "Zed")
    ),
    **{
        f"{vertical}/1/cut.pdf": make_form_pdf("cut off")[:-9]
        for vertical in ("fins", "gaming", "dnb", "telco", "mfg")
    },
}


def add_edge_case_rows(tables: SourceTables) -> str:
    names = [
        "Café Öst",
        "CAFÉ OST",
        "café öst #12",
        "Acme",
        "ACME!",
        "zzz",
        "星野屋",
        "𠮷野家",
        "a",
        *BLANK_TEXTS,
    ]
    amounts = [1.005, -2.5, None, math.nan, math.inf, 1e20, 0.0]
    dates = ["2025-02-30", "03/04/2025", "2025-3-4", None, "2025-03-04", "13/01/2025"]
    transactions = [
        {
            "transaction_id": f"T{i:03}",
            "merchant_name_raw": names[i % len(names)],
            "amount": amounts[i // 3 % len(amounts)],
            "transaction_date": dates[i % len(dates)],
            "currency": ["usd", "USD", None][i % 3],
            "customer_id": [None, "C1"][i // 5 % 2],
        }
        for i in range(60)
    ]
    offers = [
        "APR 8.5% to 9%. Minimum income $12,500. Max $99999999999999999999999.",
        "apr 8.5% TO 9%; minimum income $12,500 max $99999999999999999999999",
        "Fee 2%. APR: 0%–4%",
        "APRIL offer at 3%. Maximal $5. Incomes vary.",
        "APR 9% - 3%\nincome of at least $7",
        *BLANK_TEXTS,
    ]
    notes = [
        "lot 2024 17, then LOT-2024-18. Root cause: a cracked hose",
        "PILOT-2024-17",
        "#LOT-2019-5",
        *BLANK_TEXTS,
    ]
    transcripts = [
        "Customer: roaming fee",
        "customer: ROAMING FEE",
        "x" * 9000,
        "refund " * 3,
        *BLANK_TEXTS,
    ]
    prospects = [
        ("P1", "2025-01-01", "Old Name", None, "1,200 employees. Series b. Stack: X."),
        (
            "P1",
            "2025-02-01",
            "Northwind Trading Group",
            " HTTP://WWW.north.example/a ",
            None,
        ),
        (
            "P2",
            "2025-01-01",
            "Northwind Trading Groups",
            "",
            "A public firm with 7 staff; challenge: cost",
        ),
        (
            "P3",
            "2025-01-01",
            "???",
            "north.example",
            "Seeds and republics. Challenge: .",
        ),
        ("P4", "2025-01-01", "???", "https://", ""),
        ("P5", "2025-01-01", None, "", "It runs on Y"),
        ("P6", "2025-01-01", "{angle} & Co", None, "Main challenge: 100% manual"),
    ]
    columns = ("prospect_id", "created_at", "company_name", "website", "description")
    for _ in range(2):
        tables.add("merchant_transactions", transactions)
        tables.add_texts("product_documents", "document_text", offers)
        tables.add_texts(
            "maintenance_logs", "technician_notes", notes, downtime_hours=1.5
        )
        tables.add(
            "maintenance_logs",
            [
                {
                    "log_id": "9",
                    "technician_notes": "LOT-2024-17",
                    "downtime_hours": math.inf,
                }
            ],
        )
        tables.add_texts("customer_calls", "transcript", transcripts)
        tables.add_texts(
            "player_reports", "description", ["aim", "AIM", "no match", *BLANK_TEXTS]
        )
        tables.add("prospect_companies", [dict(zip(columns, row)) for row in prospects])
    tables.add_texts(
        "merchant_canonical",
        "canonical_name",
        [None, "Acme", "acme", "Café Öst", "--", "𠮷野家 本店"],
    )
    tables.add_texts(
        "resolution_playbooks",
        "steps",
        [None, "...", "refund fee", "fee refund", "roaming"],
    )
    batches = [
        (" lot-2024-17 ", "Zed"),
        ("LOT-2024-17", "Äb"),
        ("LOT-2024-17", "Zed"),
        ("LOT-2019-5", None),
        (None, "Ab"),
    ]
    tables.add(
        "components",
        [
            dict(component_id=str(i), batch_id=b, supplier=s)
            for i, (b, s) in enumerate(batches)
        ],
    )
    tables.add_texts(
        "icp_profiles",
        "description",
        [None, "--", "public firm with staff", "staff with firm, public"],
    )
    tables.add(
        "document_files",
        [make_upload_row(path, content) for path, content in EDGE_CASE_UPLOADS.items()],
    )
    return tables.add("chat_logs", [])
