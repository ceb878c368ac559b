"""Fixed lists the reports are defined over.

These values must stay exactly as written: report labels, audit ids, resource
groupings and web-API patterns are part of each report's output.
"""

from __future__ import annotations

# Lab report categories: (id under categories.<id>.score, output label).
CATEGORIES: list[tuple[str, str]] = [
    ("performance", "Performance"),
    ("accessibility", "Accessibility"),
    ("best-practices", "BestPractices"),
    ("seo", "SEO"),
    ("pwa", "PWA"),
]

# Lab audits counted by the audit reports, in output order: (audit id, label).
# The label is the id with '-' turned into '_', except for three renamed ones.
_AUDIT_IDS = [
    "first-contentful-paint", "first-meaningful-paint", "first-cpu-idle", "interactive",
    "speed-index", "estimated-input-latency", "service-worker", "works-offline",
    "without-javascript", "is-on-https", "redirects-http", "load-fast-enough-for-pwa",
    "webapp-install-banner", "splash-screen", "themed-omnibox", "viewport",
    "appcache-manifest", "no-websql", "uses-http2", "uses-passive-event-listeners",
    "no-mutation-events", "no-document-write", "geolocation-on-start",
    "no-vulnerable-libraries", "notification-on-start", "deprecations",
    "manifest-short-name-length", "password-inputs-can-be-pasted-into", "errors-in-console",
    "uses-responsive-images", "uses-webp-images", "offscreen-images", "image-aspect-ratio",
]
_AUDIT_RENAMES = {
    "works-offline": "work_offline",
    "redirects-http": "redirect_http",
    "uses-webp-images": "uses_webp",
}
AUDITS: list[tuple[str, str]] = [
    (audit_id, _AUDIT_RENAMES.get(audit_id, audit_id.replace("-", "_"))) for audit_id in _AUDIT_IDS
]

# Page-weight percentiles: (label, rank fraction in hundredths).  Each label's
# ordinal n is read at rank fraction (n - 1) / 100, so "Median" is 0.49.
WEIGHT_PERCENTILES: list[tuple[str, int]] = [
    ("Pct25th", 24),
    ("Median", 49),
    ("Pct75th", 74),
    ("Pct85th", 84),
    ("Pct95th", 94),
]
MEDIAN_HUNDREDTHS = 49

# Resource groups of the page-weight reports: label -> byte columns summed.
# A group is null when any of its columns is null.
RESOURCES: list[tuple[str, list[str]]] = [
    ("HTML", ["bytesHtml"]),
    ("CSS", ["bytesCSS"]),
    ("JavaScript", ["bytesJS"]),
    ("Images", ["bytesImg"]),
    ("Fonts", ["bytesFont"]),
    ("Others", ["bytesHtmlDoc", "bytesFlash", "bytesJson", "bytesOther"]),
]

# Web-API patterns matched against response bodies: (label, regular expression).
# Case-sensitive; '^' is the start of the whole body.
API_PATTERNS: list[tuple[str, str]] = [
    ("script_async", "^<script.*async"),
    ("script_defer", "^<script.*defer"),
    ("asset_preload", "^<link.*preload"),
    ("asset_prefetch", "^<link.*prefetch"),
    ("preconnect", "^<link.*preconnect"),
    ("dns_preconnect", "^<link.*dns-prefetch"),
    ("intersection_observer", "^IntersectionObserver"),
    ("network_information", "^NetworkInformation.effectiveType"),
    ("service_worker", "^navigator.serviceWorker.register"),
    ("image_picture", "<picture>"),
    ("image_srcset", "srcset="),
]

# Technologies split out of the base cohort by default.
DEFAULT_TECHNOLOGIES: list[str] = [
    "WordPress", "React", "PHP", "Vue.js", "Google AdSense", "AngularJS",
]

DEFAULT_COUNTRY = "id"

BASE_COHORT = "origins"

# Field paint histogram bins, by start in milliseconds.
FCP_BIN_STARTS = [0, 1000, 3000, 6000]
