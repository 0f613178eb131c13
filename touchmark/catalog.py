"""Registry of the jobs and incremental tables exposed by the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmodule

from pyspark.sql import DataFrame

from touchmark.analytics.campaigns import (
    best_campaigns_per_month,
    branch_response_subtotals,
    campaign_performance,
)
from touchmark.analytics.contacts import (
    batch_follow_up_effect,
    contact_fatigue_curve,
    daily_channel_delivery,
)
from touchmark.analytics.control_groups import control_group_uplift, draw_control_group
from touchmark.analytics.costs import campaign_return_on_cost
from touchmark.analytics.credit_rules import multi_touch_credit, prior_touch_attribution
from touchmark.analytics.customers import (
    customer_response_profile,
    weekly_cohort_conversion,
)
from touchmark.analytics.demand import (
    monthly_tariff_funnel,
    product_basket_rules,
    time_to_issue_curve,
)
from touchmark.analytics.identities import link_customer_identities
from touchmark.analytics.markov import markov_campaign_attribution
from touchmark.analytics.overlap import campaign_audience_overlap
from touchmark.analytics.paths import channel_paths_to_request
from touchmark.analytics.reactions import follow_up_call_list, reaction_funnel
from touchmark.analytics.response_windows import (
    cross_product_responses,
    response_lag_curve,
    window_length_sensitivity,
)
from touchmark.analytics.shapley import shapley_channel_credit
from touchmark.audits.credits import audit_doubtful_credits, reconcile_report_totals
from touchmark.audits.dictionary import audit_dictionary_coverage
from touchmark.audits.inputs import (
    audit_orphan_keys,
    audit_repeated_keys,
    validate_input_tables,
)
from touchmark.audits.pressure import contact_pressure_breaches
from touchmark.audits.requests import (
    quarantine_bad_requests,
    unattributed_request_reasons,
)
from touchmark.estimates.amounts import (
    approx_issue_quantiles,
    bootstrap_amount_intervals,
)
from touchmark.estimates.heavy_customers import approx_most_contacted_customers
from touchmark.estimates.reach import approx_campaign_reach, approx_rolling_reach
from touchmark.maintenance.dictionary import merge_campaign_dictionary
from touchmark.maintenance.ledger import Ledger
from touchmark.maintenance.mobile_offers import MobileOffers, StableMobileIds
from touchmark.maintenance.request_status import RequestStatus
from touchmark.maintenance.responses import replace_product_responses
from touchmark.maintenance.retention import erase_expired_customers
from touchmark.maintenance.winners import Winners
from touchmark.models.allocation import allocate_offers_under_capacity
from touchmark.models.channel_mix import channel_mix_model
from touchmark.models.forecast import forecast_daily_requests
from touchmark.models.issue_amounts import issue_amount_model
from touchmark.models.labels import learn_campaign_labels
from touchmark.models.recommendations import next_best_product
from touchmark.models.response import contact_uplift_model, response_propensity_model
from touchmark.models.segments import customer_segments
from touchmark.plans import publishing, relations, report, stages, steps
from touchmark.streaming.communications import LiveCommunications
from touchmark.streaming.episodes import ContactEpisodes
from touchmark.streaming.totals import HourlyContactCounts, SlidingIssueTotals
from touchmark.streaming.unanswered import UnansweredContacts

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, list[Job]] = {
    "Report": [
        report.campaign_response_report,
        report.report_with_rebuilt_dictionary,
        publishing.publish_report_tables,
        stages.stage_contacts_with_branch,
        stages.stage_offers_and_reactions,
        stages.stage_offer_products,
        report.build_communications,
        report.append_mobile_contacts,
        report.build_campaign_dictionary,
        merge_campaign_dictionary,
        report.attribute_responses,
        report.attribute_mobile_responses,
        replace_product_responses,
        erase_expired_customers,
        relations.normalize_requests,
        relations.filter_requests_by_tariff,
        relations.parse_mobile_offers,
        relations.contacted_offers,
        relations.product_touches,
        relations.last_touch_winners,
    ],
    "Audits": [
        validate_input_tables,
        audit_orphan_keys,
        audit_repeated_keys,
        audit_dictionary_coverage,
        quarantine_bad_requests,
        unattributed_request_reasons,
        reconcile_report_totals,
        audit_doubtful_credits,
        contact_pressure_breaches,
    ],
    "Analytics": [
        campaign_performance,
        campaign_return_on_cost,
        branch_response_subtotals,
        best_campaigns_per_month,
        control_group_uplift,
        draw_control_group,
        multi_touch_credit,
        prior_touch_attribution,
        markov_campaign_attribution,
        shapley_channel_credit,
        window_length_sensitivity,
        response_lag_curve,
        cross_product_responses,
        daily_channel_delivery,
        batch_follow_up_effect,
        contact_fatigue_curve,
        reaction_funnel,
        follow_up_call_list,
        campaign_audience_overlap,
        customer_response_profile,
        weekly_cohort_conversion,
        channel_paths_to_request,
        link_customer_identities,
        monthly_tariff_funnel,
        time_to_issue_curve,
        product_basket_rules,
    ],
    "Estimates": [
        approx_campaign_reach,
        approx_rolling_reach,
        approx_issue_quantiles,
        approx_most_contacted_customers,
        bootstrap_amount_intervals,
    ],
    "Models": [
        response_propensity_model,
        contact_uplift_model,
        issue_amount_model,
        learn_campaign_labels,
        customer_segments,
        next_best_product,
        forecast_daily_requests,
        channel_mix_model,
        allocate_offers_under_capacity,
    ],
    "Single steps": [step for step in vars(steps).values() if getmodule(step) is steps],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}

LEDGERS: dict[str, type[Ledger]] = {
    table_cls.name: table_cls
    for table_cls in (
        LiveCommunications,
        RequestStatus,
        Winners,
        MobileOffers,
        StableMobileIds,
        UnansweredContacts,
        HourlyContactCounts,
        ContactEpisodes,
        SlidingIssueTotals,
    )
}
