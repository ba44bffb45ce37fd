"""Source schemas and file formats. Files are untyped, and fields map to columns by position."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Source:
    """A source table's schema and file format (unquoted delimited text with a header line)."""

    name: str
    schema: StructType
    separator: str = "\t"
    compression: str = "none"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def header(self) -> str:
        return self.separator.join(self.columns)


def _build_schema(
    column_names: str,
    default: DataType = StringType(),
    types: Mapping[str, DataType] | None = None,
) -> StructType:
    types = types or {}
    return StructType(
        [StructField(name, types.get(name, default)) for name in column_names.split()]
    )


# Column names are listed in the order they appear in the source files.

CENSUS = Source(
    "census",
    _build_schema(
        """censustract county borough totalpop men women hispanic white black native asian citizen
        income incomeerr incomepercap incomepercaperr poverty childpoverty professional service
        office construction production drive carpool transit walk othertransp workathome
        meancommute employed privatework publicwork selfemployed familywork unemployment""",
        default=DoubleType(),
        types={
            **dict.fromkeys(["censustract", "county", "borough"], StringType()),
            **dict.fromkeys(
                ["totalpop", "men", "women", "citizen", "employed"], IntegerType()
            ),
            **dict.fromkeys(
                ["income", "incomeerr", "incomepercap", "incomepercaperr"],
                IntegerType(),
            ),
        },
    ),
    separator=",",
)

CENSUS_BLOCK = Source(
    "census_block",
    _build_schema(
        "latitude longitude blockcode county",
        types={"latitude": DoubleType(), "longitude": DoubleType()},
    ),
    separator=",",
)

CRIME = Source(
    "crime",
    _build_schema(
        """cmplnt_num cmplnt_fr_dt cmplnt_fr_tm cmplnt_to_dt cmplnt_to_tm addr_pct_cd rpt_dt ky_cd
        ofns_desc pd_cd pd_desc crm_atpt_cptd_cd law_cat_cd borough loc_of_occur_desc
        prem_typ_desc juris_desc jurisdiction_code parks_nm hadevelopt housing_psa x_coord_cd
        y_coord_cd susp_age_group susp_race susp_sex transit_district latitude longitude lat_lon
        patrol_boro station_name vic_age_group vic_race vic_sex"""
    ),
    compression="gzip",
)

EVICTIONS = Source(
    "evictions",
    _build_schema(
        """court_index_number docket_number eviction_address eviction_apartment_number
        executed_date marshal_first_name marshal_last_name residential_or_commercial borough
        eviction_postcode ejectment eviction_or_legal_possession latitude longitude
        community_board council_district census_tract bin bbl nta"""
    ),
)

GRAD_OUTCOMES = Source(
    "grad_outcomes",
    _build_schema(
        """demographic dbn school_name cohort total_cohort total_grads_n total_grads_perc_cohort
        total_regents_n total_regents_perc_cohort total_regents_perc_grads advanced_regents_n
        advanced_regents_perc_cohort advanced_regents_perc_grads regents_wo_advanced_n
        regents_wo_advanced_perc_cohort regents_wo_advanced_perc_grads local_n local_perc_cohort
        local_perc_grads still_enrolled_n still_enrolled_perc_cohort dropped_out_n
        dropped_out_perc_cohort"""
    ),
)

HS_INFO = Source(
    "hs_info",
    _build_schema(
        """dbn school_name borough building_code phone_number fax_number grade_span_min
        grade_span_max expgrade_span_min expgrade_span_max bus subway primary_address_line_1 city
        state_code postcode website total_students campus_name school_type overview_paragraph
        program_highlights language_classes advancedplacement_courses online_ap_courses
        online_language_courses extracurricular_activities psal_sports_boys psal_sports_girls
        psal_sports_coed school_sports partner_cbo partner_hospital partner_highered
        partner_cultural partner_nonprofit partner_corporate partner_financial partner_other
        addtl_info1 addtl_info2 start_time end_time se_services ell_programs
        school_accessibility_description number_programs priority01 priority02 priority03
        priority04 priority05 priority06 priority07 priority08 priority09 priority10 location_1
        community_board council_district census_tract bin bbl nta"""
    ),
)

JOBS = Source(
    "jobs",
    _build_schema(
        """job_id agency posting_type num_of_positions business_title civil_service_title
        title_classification title_code_no level job_category fulltime_or_parttime_indicator
        career_level salary_range_from salary_range_to salary_frequency work_location
        division_or_work_unit job_description minimum_qual_requirements preferred_skills
        additional_information to_apply hours_or_shift work_location_1 recruitment_contact
        residency_requirement posting_date post_until posting_updated process_date"""
    ),
)

# Landing table for newly delivered files, with one row per unparsed line.
LANDED_LINES = Source(
    "landed_lines",
    _build_schema(
        "line_id feed file_name line_no line",
        types={"line_id": LongType(), "line_no": IntegerType()},
    ),
)

RAW_SOURCES = (CENSUS, CENSUS_BLOCK, CRIME, EVICTIONS, GRAD_OUTCOMES, HS_INFO, JOBS)
DELIVERED_FEEDS = (CENSUS, CRIME, EVICTIONS)

CENSUS_MEASURES = [
    field.name for field in CENSUS.schema if field.dataType != StringType()
]
