"""Registry of batch jobs, grouped by purpose, and streaming jobs."""

from deedworks.changes import closings, jobs
from deedworks.feed import (
    clients,
    deals,
    employees,
    offices,
    parsing,
    properties,
    side_records,
    validation,
)
from deedworks.integrity import (
    checks,
    conflicts,
    duplicates,
    enforcement,
    reconcile,
    repairs,
)
from deedworks.models import lead_conversion, sale_price, tenant_risk
from deedworks.plans import cycle, load, merge, preview, publish
from deedworks.reports import amenities, market, matching, pricing, rentals, staff
from deedworks.reports.clients import lead_segment_conversion
from deedworks.reports.offices import approx_office_reach
from deedworks.streaming import attribution, dashboards, feed, status

JOB_GROUPS = {
    "Inspect the feed": (
        validation.validate_feed_rows,
        side_records.quarantine_side_records,
        parsing.audit_unmapped_codes,
        parsing.type_feed_values,
        parsing.parse_addresses,
        parsing.parse_bed_bath,
        parsing.parse_client_info,
        properties.listing_price_changes,
        preview.feed_to_seasonal_report,
    ),
    "Derive one table from the feed": (
        offices.build_offices,
        employees.build_employees,
        clients.build_clients,
        properties.build_property_types,
        properties.build_properties,
        properties.build_property_status,
        properties.build_property_features,
        properties.build_property_media,
        deals.build_transactions,
        deals.build_commissions,
        deals.build_commission_ledger,
        side_records.build_appointments,
        side_records.build_documents,
        side_records.build_leads,
        side_records.build_leases,
        side_records.build_payments,
        side_records.build_campaigns,
    ),
    "Load and merge": (
        load.replay_load_row_by_row,
        merge.load_into_stored_tables,
        merge.merge_offices,
        merge.merge_employees,
        merge.merge_clients,
        merge.upsert_listings,
        merge.upsert_deals,
        merge.grant_client_roles,
        cycle.load_update_and_report,
    ),
    "Check and repair": (
        checks.check_row_constraints,
        checks.check_column_domains,
        checks.check_required_columns,
        checks.check_foreign_keys,
        checks.check_unique_keys,
        conflicts.overlapping_leases,
        conflicts.double_booked_appointments,
        conflicts.missing_client_roles,
        duplicates.duplicate_client_groups,
        duplicates.merge_duplicate_clients,
        repairs.apply_column_defaults,
        repairs.delete_withdrawn_listings,
        repairs.remove_repeated_records,
        enforcement.enforce_store_constraints,
        reconcile.reconcile_store_with_feed,
    ),
    "Apply changes": (
        closings.close_listings_on_deals,
        jobs.status_transitions,
        jobs.commission_on_completion,
        jobs.convert_leads_to_clients,
        jobs.apply_status_updates,
    ),
    "Client reports": publish.CLIENT_REPORTS,
    "Management reports": publish.MANAGEMENT_REPORTS,
    "Further analyses": (
        pricing.comparable_sales_pricing,
        pricing.approx_price_quantiles,
        market.neighborhood_activity,
        matching.match_leads_to_listings,
        amenities.amenity_sale_premium,
        rentals.lease_arrears,
        lead_segment_conversion,
        approx_office_reach,
        staff.agent_scorecard,
        staff.agent_positions,
        staff.management_chains,
        staff.team_sales_rollup,
    ),
    "Models": (
        lead_conversion.lead_conversion_model,
        sale_price.sale_price_model,
        tenant_risk.tenant_risk_model,
    ),
    "Publish": (
        publish.publish_normalized_store,
        publish.refresh_client_reports,
        publish.refresh_management_reports,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}

# Stream name -> (job, source tables read as file streams).
STREAMS = {
    job.__name__: (job, sources)
    for job, *sources in (
        (feed.load_arriving_files, "deal_feed"),
        (feed.close_listings, "deals"),
        (status.apply_updates, "status_updates"),
        (status.track_status, "status_updates"),
        (status.book_commissions, "status_updates"),
        (status.convert_leads, "status_updates"),
        (dashboards.count_daily_updates, "status_updates"),
        (dashboards.count_weekly_inquiries, "leads"),
        (dashboards.total_rent_by_office, "lease_payments"),
        (attribution.match_inquiries, "campaigns", "leads"),
    )
}
