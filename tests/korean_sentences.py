"""Synthetic Korean test sentences, mapped to their nouns of two or more syllables."""

NOUNS_BY_SENTENCE = {
    "서양 철학 입문": "서양 철학 입문",
    "저자는 아름다운 문장으로 새로운 세계를 쉽게 풀어낸다.": "저자 문장 세계",
    "소년은 천천히 학교에 갔다.": "소년 학교",
    "이 책은 현대 사회의 불평등을 날카롭게 분석한다.": "현대 사회 불평등 분석",
    "전쟁이 끝난 뒤 가족들은 고향으로 돌아왔습니다.": "전쟁 가족 고향",
    "작은 습관이 인생을 바꾼다는 사실을 보여준다.": "습관 인생 사실",
    "그녀는 낯선 도시에서 오랜 친구를 우연히 만났다.": "도시 친구",
    "과학자들은 우주의 기원을 밝히려고 끊임없이 연구하는 사람이다.": "과학자 우주 기원 연구 사람",
    "따뜻한 위로와 용기가 필요한 독자에게 권합니다.": "위로 용기 필요 독자",
    "조선 시대 왕실의 음식 문화를 사진과 함께 소개한다.": "조선 시대 왕실 음식 문화 사진 소개",
    "어두운 골목에서 벌어진 사건을 형사가 끝까지 쫓는다.": "골목 사건 형사",
    "아이들이 즐겁게 읽을 수 있는 동화를 모았다.": "아이 동화",
    "경제를 모르면 투자에서 성공하기 어렵다.": "경제 투자 성공",
    "스님의 말씀은 지친 마음에 깊은 평화를 준다.": "스님 말씀 마음 평화",
    "여행을 떠나기 전에 반드시 알아야 할 정보만 담았습니다.": "여행 정보",
    "사랑과 이별, 그리고 죽음에 대한 열두 편의 이야기": "사랑 이별 죽음 이야기",
    "기술이 빠르게 변하면서 직업의 의미도 달라졌다.": "기술 직업 의미",
    "어머니께서 남기신 편지에는 놀라운 비밀이 숨어 있었다.": "어머니 편지 비밀",
    "역사는 승자의 기록이지만 문학은 패자의 목소리를 듣는다.": "역사 승자 기록 문학 패자 목소리",
    "초보자도 그림처럼 선명하게 원리를 배울 수 있도록 구성되었다.": "초보자 그림 원리 구성",
    "우리는 매일 수많은 선택을 하며 살아간다.": "매일 선택",
    "작가는 담담한 시선으로 노년의 고독을 그려냈다.": "작가 시선 노년 고독",
    "바닷가 마을에 사는 소녀가 이상한 상자를 주웠다.": "바닷가 마을 소녀 상자",
    "실패를 두려워하지 않는 태도가 조직을 강하게 만든다.": "실패 태도 조직",
    "성경을 처음 읽는 신자들을 위한 친절한 안내서입니다.": "성경 처음 신자 안내서",
    "뜨거운 여름날 시작된 모험은 겨울까지 이어졌다.": "여름날 시작 모험 겨울",
    "돈의 흐름을 알면 미래가 보인다.": "흐름 미래",
    "시인은 사라져 가는 풍경을 조용히 노래한다.": "시인 풍경 노래",
    "복잡한 이론을 풍부한 사례와 도표로 설명하였다.": "이론 사례 도표 설명",
    "범인은 누구이며 왜 그런 짓을 저질렀을까?": "범인",
    "부모와 자녀가 함께 나눌 질문들이 가득하다.": "부모 자녀 질문",
    "건강한 식사와 가벼운 운동만으로 몸은 달라집니다.": "건강 식사 운동",
}
