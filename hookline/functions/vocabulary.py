"""Keyword lists, signal names and explanation phrases of the risk model.

These values define the hand-crafted signals and the explanation text, so
they must stay exactly as written for scores and sentences to match the
model they were trained with.
"""

from __future__ import annotations

# Urgency phrases (12).
URGENCY_WORDS = (
    "urgent", "immediately", "asap", "hurry", "expires", "deadline",
    "limited time", "act now", "last chance", "today only", "expiring",
    "respond now",
)

# Financial phrases (13).
FINANCIAL_WORDS = (
    "bank", "account", "credit", "debit", "paypal", "wire transfer",
    "payment", "invoice", "billing", "refund", "transaction",
    "social security", "routing number",
)

# Call-to-action phrases (12).
ACTION_WORDS = (
    "click here", "click the link", "verify", "confirm", "login", "log in",
    "sign in", "update your", "validate", "submit", "download", "install",
)

# Threat phrases (10).
THREAT_WORDS = (
    "suspended", "locked", "unauthorized", "security alert", "hacked",
    "compromised", "breach", "violation", "illegal", "lawsuit",
)

# Prize phrases (9).
PRIZE_WORDS = (
    "winner", "you have won", "prize", "lottery", "congratulations",
    "you have been selected", "free gift", "reward", "million dollars",
)

# Free mail providers (12); a sender domain must equal one exactly.
FREE_PROVIDERS = (
    "gmail.com", "yahoo.com", "hotmail.com", "outlook.com", "aol.com",
    "mail.com", "protonmail.com", "icloud.com", "live.com", "msn.com",
    "ymail.com", "inbox.com",
)

# The 22 hand-crafted signals, in feature-vector order.
SIGNAL_NAMES = (
    "text_char_count",
    "text_word_count",
    "text_avg_word_len",
    "text_exclamation_count",
    "text_question_count",
    "text_caps_ratio",
    "text_has_html",
    "text_urgency_kw",
    "text_financial_kw",
    "text_action_kw",
    "text_threat_kw",
    "text_prize_kw",
    "subject_len",
    "subject_exclamation",
    "subject_all_caps",
    "subject_urgency_kw",
    "subject_action_kw",
    "sender_free_provider",
    "sender_domain_has_digits",
    "sender_has_display_name",
    "url_count",
    "url_density",
)

# Plain-English phrases for signals named in explanations (15); any other
# signal is named by its identifier with '_' replaced by a space.
SIGNAL_PHRASES = {
    "text_urgency_kw": "high urgency keyword count",
    "text_financial_kw": "financial-account language",
    "text_action_kw": "strong call-to-action language",
    "text_threat_kw": "threat or account-lock wording",
    "text_prize_kw": "prize/winner language",
    "subject_urgency_kw": "urgent subject wording",
    "subject_action_kw": "action-oriented subject wording",
    "subject_all_caps": "all-caps subject style",
    "subject_exclamation": "excessive subject punctuation",
    "sender_free_provider": "free email provider sender",
    "sender_domain_has_digits": "sender domain with numeric pattern",
    "url_count": "multiple URLs",
    "url_density": "elevated URL density",
    "text_has_html": "HTML-heavy message body",
    "text_caps_ratio": "unusually high all-caps ratio",
}

# Reliability thresholds of the scorer.
MIN_WORDS = 50
MIN_VOCAB_HITS = 10

# Verdict labels.
PHISHING = "PHISHING"
LEGITIMATE = "LEGITIMATE"
