"""Listing, search and lookup jobs."""

from __future__ import annotations

from courtside.operators import listings
from courtside.plans.report import report

reservation_list = report(listings.reservation_list)
paginate_listing = report(listings.paginate_listing)
listing_pages = report(listings.listing_pages)
pending_queue = report(listings.pending_queue)
day_sheet = report(listings.day_sheet)
billing_list = report(listings.billing_list)
payment_ledger = report(listings.payment_ledger)
player_payments = report(listings.player_payments)
court_search = report(listings.court_search)
public_courts = report(listings.public_courts)
user_search = report(listings.user_search)
lookup_by_id = report(listings.lookup_by_id)
scope_rows = report(listings.scope_rows)
account_eligibility = report(listings.account_eligibility)
